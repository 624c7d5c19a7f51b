"""Order pricing, value segments and the product-to-category lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercado.functions.rounding import round_half_even_exact, round_half_even_scaled

# Segment thresholds on the rounded order total: premium from 1000, medium from 200.
PREMIUM_FROM = 1000.0
MEDIUM_FROM = 200.0


def subtotal(quantity: Column, price: Column) -> Column:
    """Units times unit price, unrounded."""
    return quantity.cast("double") * price.cast("double")


def discount_value(subtotal_col: Column, discount_pct: Column) -> Column:
    """Discount amount of a percentage; the percentage is not range-checked."""
    return subtotal_col * (discount_pct.cast("double") / F.lit(100.0))


def total_less_discount(subtotal_col: Column, discount_value_col: Column) -> Column:
    """Relational total: subtotal minus discount, rounded half even after scaling."""
    return round_half_even_scaled(subtotal_col - discount_value_col)


def raw_total_less_discount(quantity: Column, price: Column, discount_pct: Column) -> Column:
    """The unrounded relational total."""
    sub = subtotal(quantity, price)
    return sub - discount_value(sub, discount_pct)


def total_by_factor(quantity: Column, price: Column, discount_pct: Column) -> Column:
    """Feed total: ``(quantity * price) * (1 - pct / 100)``, rounded on the exact binary value."""
    factor = F.lit(1.0) - discount_pct.cast("double") / F.lit(100.0)
    return round_half_even_exact(subtotal(quantity, price) * factor)


def segment(total: Column, premium_from: float = PREMIUM_FROM, medium_from: float = MEDIUM_FROM) -> Column:
    """'premium' from ``premium_from``, 'medium' from ``medium_from``, else 'basic'.

    Both thresholds are inclusive; NULL, NaN and negative totals are 'basic'.
    """
    t = F.nanvl(total, F.lit(None).cast("double"))
    return (
        F.when(t >= F.lit(premium_from), F.lit("premium"))
        .when(t >= F.lit(medium_from), F.lit("medium"))
        .otherwise(F.lit("basic"))
    )


# Product of a feed order and its category, in the order the products are drawn.
FEED_PRODUCTS = ["Laptop", "Mouse", "Teclado", "Monitor", "Audífonos"]
FEED_CATEGORY_OF_PRODUCT = {
    "Laptop": "Computadores",
    "Mouse": "Periféricos",
    "Teclado": "Periféricos",
    "Monitor": "Pantallas",
    "Audífonos": "Audio",
}


def category_of_product(product: Column, mapping: dict[str, str] | None = None) -> Column:
    """Look the category of a product up; an unknown product raises an error."""
    mapping = mapping or FEED_CATEGORY_OF_PRODUCT
    pairs = [F.lit(v) for item in mapping.items() for v in item]
    found = F.element_at(F.create_map(*pairs), product)
    missing = F.raise_error(F.concat(F.lit("unknown product: "), F.coalesce(product, F.lit("NULL"))))
    return F.when(found.isNotNull(), found).otherwise(missing.cast("string"))
