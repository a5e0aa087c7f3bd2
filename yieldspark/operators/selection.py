"""Choosing what to analyse: selections, tester kinds, facet trees, names and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldspark.functions.names import readable_label

DEFAULT_TEST_COUNT = 5

# Tester kinds of sources without an operation.
SOURCE_KINDS = {"board": "PCBA", "final_results": "FINAL", "rf_results": "RF BOX"}
# Display order of the well-known tester kinds; other kinds follow alphabetically.
KIND_ORDER = ["PCBA", "RF", "RF BOX", "FT", "FINAL", "SUB-ASSY", "SUS-ASSY"]


class EmptySelection(ValueError):
    """The requested tests and stations select no measurement."""


def select_measurements(
    measurements: DataFrame,
    tests: list[str] | None = None,
    stations: list[str] | None = None,
    check_empty: bool = True,
) -> DataFrame:
    """Rows of the requested tests and stations (null stations never selected).

    Default tests: the first ``DEFAULT_TEST_COUNT`` distinct names in binary order; default
    stations: all. An empty result raises ``EmptySelection``.
    """
    rows = measurements.where(F.col("station").isNotNull())
    if stations:
        rows = rows.where(F.col("station").isin(stations))
    if tests:
        rows = rows.where(F.col("test_name").isin(tests))
    else:
        first = (
            measurements.select("test_name").where(F.col("test_name").isNotNull()).distinct()
            .orderBy("test_name").limit(DEFAULT_TEST_COUNT)
        )
        # At most DEFAULT_TEST_COUNT rows by construction.
        rows = rows.join(F.broadcast(first), "test_name", "left_semi")
    if check_empty and rows.isEmpty():
        raise EmptySelection("the selection holds no measurement")
    return rows.select(measurements.columns)


def default_tests(measurements: DataFrame) -> DataFrame:
    return (
        measurements.select("test_name").where(F.col("test_name").isNotNull()).distinct()
        .orderBy("test_name").limit(DEFAULT_TEST_COUNT)
    )


def tester_kind(operation: Column | str = "operation", source: Column | str = "source") -> Column:
    """Tester kind: the trimmed operation when not blank, else the source's kind, else 'Other'."""
    op = F.col(operation) if isinstance(operation, str) else operation
    src = F.col(source) if isinstance(source, str) else source
    op_t = F.trim(op)
    by_source = F.coalesce(
        F.when(src == "board", F.lit(SOURCE_KINDS["board"]))
        .when(src == "final_results", F.lit(SOURCE_KINDS["final_results"]))
        .when(src == "rf_results", F.lit(SOURCE_KINDS["rf_results"])),
        src,
    )
    return F.when(op_t.isNotNull() & (op_t != ""), op_t).when(src.isNotNull(), by_source).otherwise(F.lit("Other"))


def selection_facets(measurements: DataFrame) -> DataFrame:
    """Facet tree rows: (kind, kind_rank, test_name, sorted distinct stations)."""
    rows = measurements.where(F.col("test_name").isNotNull() & F.col("station").isNotNull())
    facets = rows.groupBy(tester_kind().alias("kind"), "test_name").agg(
        F.array_sort(F.collect_set("station")).alias("stations")
    )
    kinds = facets.select("kind").distinct()
    fixed = F.array_position(F.array(*[F.lit(k) for k in KIND_ORDER]), F.trim(F.col("kind")))
    others = kinds.where(fixed == 0).withColumn(
        "kind_rank",
        (F.dense_rank().over(Window.orderBy(F.lower("kind"))) + len(KIND_ORDER)).cast("int"),
    )
    known = kinds.where(fixed > 0).withColumn("kind_rank", fixed.cast("int"))
    ranks = known.unionByName(others)
    return facets.join(ranks, "kind").select("kind", "kind_rank", "test_name", "stations")


def facet_options(facets: DataFrame, kinds: list[str], search: str, chosen_tests: list[str]) -> DataFrame:
    """Tests offered for chosen kinds matching a text search, and stations for chosen kinds and tests."""
    in_kind = facets.where(F.col("kind").isin(kinds))
    needle = search.lower()
    tests = in_kind.where(
        F.lower("test_name").contains(needle) | F.lower(readable_label("test_name")).contains(needle)
    ).select(F.lit("test").alias("facet"), F.col("test_name").alias("name"))
    st_rows = in_kind.where(F.col("test_name").isin(chosen_tests)) if chosen_tests else in_kind
    stations = st_rows.select(F.lit("station").alias("facet"), F.explode("stations").alias("name"))
    return tests.unionByName(stations).distinct()


def analysable_tests(spec_entries: DataFrame, metadata_names: list[str]) -> DataFrame:
    """Catalog names (csv keys and test names) minus metadata-only names, ranked in binary order."""
    names = spec_entries.select(F.explode(F.array("csv_key", "test_name")).alias("name")).where(
        F.col("name").isNotNull() & (F.trim("name") != "")
    ).distinct()
    names = names.where(~F.col("name").isin(metadata_names))
    return names.select(F.row_number().over(Window.orderBy("name")).cast("int").alias("rank"), "name")


def _nonempty(c: str) -> Column:
    return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))


def display_names(test_names: DataFrame, spec_entries: DataFrame) -> DataFrame:
    """Readable label per test name from the catalog; unknown names keep their own name.

    The catalog maps raw = csv_key (else test_name) to display name, else test name, else raw;
    a later entry with the same raw replaces an earlier one, in stored order (``catalog_row``,
    then list position).
    """
    raw = F.coalesce(_nonempty("csv_key"), _nonempty("test_name"))
    label = F.trim(F.coalesce(_nonempty("display_name"), _nonempty("test_name"), raw))
    entries = spec_entries.select(
        raw.alias("raw"), label.alias("label"), "catalog_row", "position"
    ).where(F.col("raw").isNotNull())
    latest = entries.groupBy("raw").agg(F.max_by("label", F.struct("catalog_row", "position")).alias("label"))
    names = test_names.select("test_name").where(F.col("test_name").isNotNull()).distinct()
    j = names.join(latest, names["test_name"] == latest["raw"], "left")
    return j.select("test_name", F.coalesce(F.col("label"), F.col("test_name")).alias("label"))
