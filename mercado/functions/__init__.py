"""Column functions: rounding rules, pricing, calendar fields, seeded draws, text."""

from mercado.functions.calendar import (
    date_text,
    iso_text,
    iso_text_of,
    midnight,
    month_of,
    now_literal,
    parse_date_text,
    quarter_of,
    read_clock,
    year_of,
)
from mercado.functions.pricing import (
    FEED_CATEGORY_OF_PRODUCT,
    FEED_PRODUCTS,
    category_of_product,
    discount_value,
    raw_total_less_discount,
    segment,
    subtotal,
    total_by_factor,
    total_less_discount,
)
from mercado.functions.rounding import (
    cents_to_money,
    div_round_half_away,
    div_round_half_even,
    exact_mean_from_cents,
    mean_cents_half_away,
    mean_cents_half_even,
    round_half_away,
    round_half_even_exact,
    round_half_even_scaled,
    sum_cents,
    to_cents,
)
from mercado.functions.seeded import choice, seeded_int, seeded_uniform, unit_draw, weighted_choice
from mercado.functions.text import money_text, pad_left, pad_right

__all__ = [
    "FEED_CATEGORY_OF_PRODUCT",
    "FEED_PRODUCTS",
    "category_of_product",
    "cents_to_money",
    "choice",
    "date_text",
    "discount_value",
    "div_round_half_away",
    "div_round_half_even",
    "exact_mean_from_cents",
    "iso_text",
    "iso_text_of",
    "mean_cents_half_away",
    "mean_cents_half_even",
    "midnight",
    "money_text",
    "month_of",
    "now_literal",
    "pad_left",
    "pad_right",
    "parse_date_text",
    "quarter_of",
    "raw_total_less_discount",
    "read_clock",
    "round_half_away",
    "round_half_even_exact",
    "round_half_even_scaled",
    "seeded_int",
    "seeded_uniform",
    "segment",
    "subtotal",
    "sum_cents",
    "to_cents",
    "total_by_factor",
    "total_less_discount",
    "unit_draw",
    "weighted_choice",
    "year_of",
]
