"""The sales report over the feed job's stored outputs.

Headline figures and three ranked breakdowns, each a lazy DataFrame on the
stored ``pedidos`` and ``resumen_categoria``; the text form renders them as
fixed-width lines with native string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado import functions as mf
from mercado.operators import summaries
from mercado.plans import feed


def report_kpis(pedidos: DataFrame) -> DataFrame:
    return summaries.kpis(pedidos)


def report_by_status(pedidos: DataFrame) -> DataFrame:
    return summaries.count_by(pedidos, "estado").select("estado", "pedidos", "position")


def report_by_city(pedidos: DataFrame) -> DataFrame:
    return summaries.count_by(pedidos, "ciudad").select("ciudad", "pedidos", "position")


def report_by_category(resumen: DataFrame) -> DataFrame:
    return summaries.rank_category_summary(resumen)


def _guard(line: Column, *parts: Column) -> Column:
    cond = None
    for p in parts:
        cond = p.isNotNull() if cond is None else cond & p.isNotNull()
    return F.when(cond, line)


def _money_digits(x: Column) -> Column:
    return F.format_number(x, 2)


def kpi_lines(kpis: DataFrame) -> DataFrame:
    """The three headline lines."""
    n, rev, avg = F.col("pedidos"), F.col("ingresos"), F.col("ticket_promedio")
    lines = F.array(
        F.struct(F.lit(1).alias("line_no"), _guard(F.concat(F.lit("Total pedidos:     "), n.cast("string")), n).alias("line")),
        F.struct(F.lit(2).alias("line_no"), _guard(F.concat(F.lit("Ingresos totales: $"), _money_digits(rev)), rev).alias("line")),
        F.struct(F.lit(3).alias("line_no"), _guard(F.concat(F.lit("Ticket promedio:  $"), _money_digits(avg)), avg).alias("line")),
    )
    return kpis.select(F.lit("kpis").alias("section"), F.inline(lines))


def count_lines(ranked: DataFrame, key: str, section: str) -> DataFrame:
    """'  <key padded to 15> <count> pedidos' per ranked row."""
    k, n = F.col(key), F.col("pedidos")
    line = F.concat(F.lit("  "), mf.pad_right(k, 15), F.lit(" "), n.cast("string"), F.lit(" pedidos"))
    return ranked.select(
        F.lit(section).alias("section"), F.col("position").alias("line_no"), _guard(line, k, n).alias("line")
    )


def category_lines(ranked: DataFrame) -> DataFrame:
    """'  <categoria padded to 15> <count right-aligned to 5> pedidos   $<money right-aligned to 10>'."""
    k, n, rev = F.col("categoria"), F.col("total_pedidos"), F.col("ingresos")
    line = F.concat(
        F.lit("  "),
        mf.pad_right(k, 15),
        F.lit(" "),
        mf.pad_left(n.cast("string"), 5),
        F.lit(" pedidos   $"),
        mf.pad_left(_money_digits(rev), 10),
    )
    return ranked.select(
        F.lit("categoria").alias("section"), F.col("position").alias("line_no"), _guard(line, k, n, rev).alias("line")
    )


def report_lines(pedidos: DataFrame, resumen: DataFrame) -> DataFrame:
    """All report lines: ``section, line_no, line``."""
    parts = [
        kpi_lines(report_kpis(pedidos)),
        count_lines(report_by_status(pedidos), "estado", "estado"),
        count_lines(report_by_city(pedidos), "ciudad", "ciudad"),
        category_lines(report_by_category(resumen)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("section", F.col("line_no").cast("int").alias("line_no"), "line")


# --- queries ----------------------------------------------------------------


def _stored(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    run = feed.fresh_run(spark, source_dir)
    return feed.read_pedidos(spark, run), feed.read_resumen(spark, run)


def sales_report_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_kpis(_stored(spark, source_dir)[0])


def sales_report_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_by_status(_stored(spark, source_dir)[0]).withColumn("position", F.col("position").cast("int"))


def sales_report_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_by_city(_stored(spark, source_dir)[0]).withColumn("position", F.col("position").cast("int"))


def sales_report_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_by_category(_stored(spark, source_dir)[1]).withColumn("position", F.col("position").cast("int"))


def sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_lines(*_stored(spark, source_dir))
