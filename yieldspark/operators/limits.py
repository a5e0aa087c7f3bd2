"""Limits: specified, tester-specific, selection-derived, user overrides and statistical.

Every lookup is resolved on distinct names or key combinations (small), never on the fact table,
and reduced to one row per key before it is joined back, so a rule never multiplies measurements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldspark.functions.names import candidate_keys, key_spaces, key_underscore, tester_aliases
from yieldspark.functions.numbers import as_limit, as_number, is_finite
from yieldspark.session import ensure_checkpoint_dir

INF = float("inf")


# ---------------------------------------------------------------- specification catalog

def load_spec_catalog(spec_catalog: DataFrame) -> DataFrame:
    """One row per catalog entry: category, 1-based position, lookup key and bounds (null = open)."""
    if "catalog_row" not in spec_catalog.columns:
        spec_catalog = spec_catalog.withColumn("catalog_row", F.lit(None).cast("struct<file:string,row:bigint>"))
    ex = spec_catalog.select("category", "catalog_row", F.posexplode("tests").alias("pos", "t"))
    t = F.col("t")
    csv_key = t["csv_key"]
    key = F.when(csv_key.isNotNull() & (F.trim(csv_key) != ""), csv_key).otherwise(t["test_name"])
    return ex.select(
        "category",
        (F.col("pos") + 1).cast("int").alias("position"),
        key.alias("key"),
        t["test_name"].alias("test_name"),
        csv_key.alias("csv_key"),
        t["display_name"].alias("display_name"),
        t["unit"].alias("unit"),
        t["type"].alias("type"),
        t["limits"]["min"].cast("double").alias("lo"),
        t["limits"]["max"].cast("double").alias("hi"),
        "catalog_row",
    )


def spec_limits(test_names: DataFrame, entries: DataFrame) -> DataFrame:
    """Specified (lo, hi, unit) per test name from the first matching catalog entry.

    A name matches an entry when its underscore key equals that of the entry's csv_key or test
    name; the first entry by (category, position) wins. Open sides and unknown tests are infinite.
    """
    match_keys = entries.select(
        "category", "position", "lo", "hi", "unit",
        F.explode(F.array(key_underscore("csv_key"), key_underscore("test_name"))).alias("mkey"),
    ).where(F.col("mkey").isNotNull() & (F.col("mkey") != ""))
    names = test_names.select("test_name").where(F.col("test_name").isNotNull()).distinct()
    names = names.withColumn("mkey", key_underscore("test_name"))
    j = names.join(match_keys, "mkey", "left")
    best = j.groupBy("test_name").agg(
        F.min(
            F.when(
                F.col("category").isNotNull(),
                F.struct("category", "position", "lo", "hi", "unit"),
            )
        ).alias("m")
    )
    m = F.col("m")
    return best.select(
        "test_name",
        F.coalesce(m["lo"], F.lit(-INF)).alias("lo"),
        F.coalesce(m["hi"], F.lit(INF)).alias("hi"),
        m["unit"].alias("unit"),
        m["category"].alias("matched_category"),
        m["position"].alias("matched_position"),
    )


# ---------------------------------------------------------------- tester limits sheet

def load_tester_limits(tester_limits: DataFrame) -> DataFrame:
    """Tester-specific and test-only lookups from the tester limits sheet.

    Names are normalised (trim, lower-case, whitespace runs collapsed); bounds accept decimal
    commas. Rows missing a bound, sheet or test are dropped. Scope 'tester' holds (alias of the
    sheet, test) with the last sheet row winning; scope 'test' holds one entry per test from the
    first sheet row. Bounds are kept as written, even inverted.
    """
    rows = tester_limits.select(
        F.col("line_no").cast("int").alias("line_no"),
        key_spaces("tester_sheet").alias("sheet"),
        key_spaces("test_name").alias("test"),
        as_limit("lower_limit").alias("lo"),
        as_limit("upper_limit").alias("hi"),
    ).where(
        F.col("lo").isNotNull() & F.col("hi").isNotNull()
        & F.col("sheet").isNotNull() & (F.col("sheet") != "")
        & F.col("test").isNotNull() & (F.col("test") != "")
    )
    tester = (
        rows.select(F.explode(tester_aliases("sheet")).alias("tester"), "test", "lo", "hi", "line_no")
        .groupBy("tester", "test")
        .agg(F.max(F.struct("line_no", "lo", "hi")).alias("w"))
        .select(
            F.lit("tester").alias("scope"), "tester", "test",
            F.col("w.lo").alias("lo"), F.col("w.hi").alias("hi"), F.col("w.line_no").alias("line_no"),
        )
    )
    test_only = (
        rows.groupBy("test")
        .agg(F.min(F.struct("line_no", "lo", "hi")).alias("w"))
        .select(
            F.lit("test").alias("scope"), F.lit(None).cast("string").alias("tester"), "test",
            F.col("w.lo").alias("lo"), F.col("w.hi").alias("hi"), F.col("w.line_no").alias("line_no"),
        )
    )
    return tester.unionByName(test_only)


LIMIT_KEY = ["operation", "source", "station", "test_name"]


def resolve_tester_limits(keys: DataFrame, tester_table: DataFrame) -> DataFrame:
    """The tester limit applying to each distinct (operation, source, station, test_name).

    Candidate tester keys: operation, source, station in that order, each giving its normalised
    self and then its other aliases alphabetically, repeats dropped. The first candidate holding a
    'tester' entry for the normalised test wins; else the test-only entry; else nothing.
    """
    cands = F.array_distinct(
        F.concat(candidate_keys("operation"), candidate_keys("source"), candidate_keys("station"))
    )
    ex = keys.select(*LIMIT_KEY, key_spaces("test_name").alias("tkey"), F.posexplode_outer(cands).alias("pos", "cand"))
    tester = tester_table.where(F.col("scope") == "tester").select(
        F.col("tester").alias("cand"), F.col("test").alias("tkey"),
        F.col("lo").alias("t_lo"), F.col("hi").alias("t_hi"),
    )
    hits = ex.join(tester, ["cand", "tkey"], "left")
    best = hits.groupBy(*LIMIT_KEY, "tkey").agg(
        F.min(F.when(F.col("t_lo").isNotNull(), F.struct("pos", "t_lo", "t_hi", "cand"))).alias("b")
    )
    test_only = tester_table.where(F.col("scope") == "test").select(
        F.col("test").alias("tkey"), F.col("lo").alias("o_lo"), F.col("hi").alias("o_hi")
    )
    j = best.join(test_only, "tkey", "left")
    b = F.col("b")
    has_t = b.isNotNull()
    has_o = F.col("o_lo").isNotNull()
    return j.select(
        *LIMIT_KEY,
        F.when(has_t, b["t_lo"]).when(has_o, F.col("o_lo")).alias("lo"),
        F.when(has_t, b["t_hi"]).when(has_o, F.col("o_hi")).alias("hi"),
        F.when(has_t, F.lit("tester")).when(has_o, F.lit("test_only")).alias("limit_source"),
        F.when(has_t, b["cand"]).alias("matched_tester"),
    )


# ---------------------------------------------------------------- selection limits

def selection_limits(selection: DataFrame, tests: list[str], spec: DataFrame) -> DataFrame:
    """Limits for judging a selection, one row per listed test.

    No finite values gives (0, 100). Otherwise the specified limits, with an open (infinite) side
    replaced by the data's min - 0.2 * span or max + 0.2 * span (span 1 when the data is constant).
    Finite bounds are kept as they are, never swapped.
    """
    spark = selection.sparkSession
    wanted = spark.createDataFrame([(t,) for t in dict.fromkeys(tests)], "test_name string")
    stats = (
        selection.where(F.col("test_name").isin(tests) & is_finite("value"))
        .groupBy("test_name")
        .agg(F.count("value").alias("n_values"), F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    )
    sp = spec.select("test_name", F.col("lo").alias("s_lo"), F.col("hi").alias("s_hi"))
    j = wanted.join(stats, "test_name", "left").join(sp, "test_name", "left")
    n = F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint")
    span = F.when(F.col("vmax") - F.col("vmin") == 0, F.lit(1.0)).otherwise(F.col("vmax") - F.col("vmin"))
    s_lo = F.coalesce(F.col("s_lo"), F.lit(-INF))
    s_hi = F.coalesce(F.col("s_hi"), F.lit(INF))
    lo = F.when(s_lo == -INF, F.col("vmin") - 0.2 * span).otherwise(s_lo)
    hi = F.when(s_hi == INF, F.col("vmax") + 0.2 * span).otherwise(s_hi)
    return j.select(
        "test_name",
        F.when(n == 0, F.lit(0.0)).otherwise(lo).alias("lo"),
        F.when(n == 0, F.lit(100.0)).otherwise(hi).alias("hi"),
        n.alias("n_values"),
    )


# ---------------------------------------------------------------- user overrides

def override_edits(edits: list[tuple]) -> list[tuple[str, float, float]]:
    """Fold a sequence of override edits into the override set, in order.

    Edits are ('set', test, lo, hi) or ('remove', test) or ('clear',). A set needs both bounds
    (otherwise it is ignored) and replaces an earlier override of the same exact name; bounds are
    stored as given.
    """
    current: dict[str, tuple[float, float]] = {}
    for e in edits:
        op = e[0]
        if op == "set":
            _, test, lo, hi = e
            if lo is None or hi is None:
                continue
            current[test] = (float(lo), float(hi))
        elif op == "remove":
            current.pop(e[1], None)
        elif op == "clear":
            current.clear()
    return [(t, lo, hi) for t, (lo, hi) in current.items()]


def apply_limit_overrides(limits: DataFrame, overrides: DataFrame) -> DataFrame:
    """Limits in force: the override for the exact test name, else the given limits."""
    o = overrides.select("test_name", F.col("lo").alias("o_lo"), F.col("hi").alias("o_hi"))
    j = limits.join(o, "test_name", "left")
    has = F.col("o_lo").isNotNull()
    return j.select(
        "test_name",
        F.when(has, F.col("o_lo")).otherwise(F.col("lo")).alias("lo"),
        F.when(has, F.col("o_hi")).otherwise(F.col("hi")).alias("hi"),
        F.when(has, F.lit("override")).otherwise(F.lit("selection")).alias("limit_source"),
    )


# ---------------------------------------------------------------- statistical limits

def finite_values(measurements: DataFrame) -> DataFrame:
    """(test_name, value) of every finite value, repeats counted."""
    return measurements.select("test_name", "value").where(
        F.col("test_name").isNotNull() & is_finite("value")
    )


def all_tests(measurements: DataFrame) -> DataFrame:
    """Distinct non-null test names."""
    return measurements.select("test_name").where(F.col("test_name").isNotNull()).distinct()


def exact_quantiles(values: DataFrame, group: str, probs: list[float]) -> DataFrame:
    """Exact linearly interpolated quantiles per group, without holding a group in memory.

    Repeats of a value are counted first, so a value that fills most rows is one row afterwards. Running counts over
    the distinct values then show which value stands at each position. Quantile p sits at 0-based position (n - 1) * p,
    interpolating between its neighbours.
    """
    counted = running_counts(values.groupBy(group, "value").agg(F.count("*").alias("n")), group, "value", "n")
    totals = counted.groupBy(F.col(group).alias("__grp")).agg(F.max("until").alias("total"))
    counted = counted.join(totals, F.col(group) == F.col("__grp")).drop("__grp")
    picked = []
    for i, p in enumerate(probs):
        pos = (F.col("total") - 1) * F.lit(p)
        at = lambda place: F.max(F.when((place >= F.col("until") - F.col("n")) & (place < F.col("until")), F.col("value")))
        low, high = at(F.floor(pos)), at(F.ceil(pos))
        picked.append((low + (high - low) * F.first(pos - F.floor(pos))).alias(f"q{i}"))
    return counted.groupBy(group).agg(F.first("total").alias("n"), *picked)


def running_counts(counts: DataFrame, group: str, order: str, n: str) -> DataFrame:
    """Add ``until``: the sum of n over a group's rows up to this one, in ascending order.

    Rows are dealt by ranges of (group, order), and each range starts from the sum of those before it, so no
    task holds a whole group. They are written to the checkpoint folder, since a second deal may cut other ranges.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    dealt = counts.repartitionByRange(group, order).withColumn("__part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, "__part").agg(F.sum(n).alias("__sum"))
    starts = starts.withColumn("__start", F.coalesce(F.sum("__sum").over(before), F.lit(0))).drop("__sum")
    within = Window.partitionBy(group, "__part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = dealt.withColumn("until", F.sum(n).over(within)).join(starts, [group, "__part"])
    return summed.withColumn("until", F.col("until") + F.col("__start")).drop("__part", "__start")


def sequence_index(df: DataFrame, group_cols: list[str], order_cols: list, out: str = "idx") -> DataFrame:
    """0-based position of each row within its group under a total order, skew-safe.

    ``row_number`` over a window would put a whole group into one task; a group may hold a third
    of all rows. Instead the rows are range-partitioned and sorted by (group, order), each
    partition's first position per group is derived from the counts of earlier partitions, and
    the index is that offset plus the row's position in its partition. The sorted rows are written
    to the checkpoint folder, since a second sort may cut them into other partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c) for c in group_cols]
    # Names sort ascending with nulls first; Columns are taken as given sort orders.
    sort_cols = [k.asc_nulls_first() for k in keys] + [
        F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_cols
    ]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    with_pos = sorted_df.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__mid", F.monotonically_increasing_id()
    ).checkpoint()
    # Rows of one group in one partition are contiguous after the sort.
    per_part = with_pos.groupBy(*group_cols, "__pid").agg(
        F.count("*").alias("__cnt"), F.min("__mid").alias("__first")
    )
    w = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("__off", F.coalesce(F.sum("__cnt").over(w), F.lit(0))).select(
        *[F.col(c).alias("__k_" + c) for c in group_cols],
        F.col("__pid").alias("__k_pid"), "__off", "__first",
    )
    cond = [with_pos[c].eqNullSafe(offsets["__k_" + c]) for c in group_cols]
    joined = with_pos.join(offsets, cond + [with_pos["__pid"] == offsets["__k_pid"]], "inner")
    return joined.select(
        *df.columns, (F.col("__off") + F.col("__mid") - F.col("__first")).cast("bigint").alias(out)
    )


def iqr_limits(measurements: DataFrame) -> DataFrame:
    """Per test: q1 - 1.5 IQR and q3 + 1.5 IQR from exact interpolated quartiles; (0, 100) under 3 values."""
    q = all_tests(measurements).join(
        exact_quantiles(finite_values(measurements), "test_name", [0.25, 0.75]), "test_name", "left"
    ).withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    iqr = F.col("q1") - F.col("q0")
    small = F.col("n") < 3
    return q.select(
        "test_name",
        F.col("n").alias("n_values"),
        F.when(small, F.lit(0.0)).otherwise(F.col("q0") - 1.5 * iqr).alias("lo"),
        F.when(small, F.lit(100.0)).otherwise(F.col("q1") + 1.5 * iqr).alias("hi"),
    )


def iqr_limits_approx(measurements: DataFrame, accuracy: int = 1000) -> DataFrame:
    """IQR limits from approximate quartiles (rank error within n / accuracy), in bounded memory."""
    q = finite_values(measurements).groupBy("test_name").agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("q"),
    )
    q = all_tests(measurements).join(q, "test_name", "left").withColumn(
        "n_values", F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint")
    )
    small = F.col("n_values") < 3
    q1 = F.when(~small, F.col("q")[0])
    q3 = F.when(~small, F.col("q")[1])
    return q.select(
        "test_name", "n_values", q1.alias("q1"), q3.alias("q3"),
    ).select(
        "test_name", "n_values", "q1", "q3",
        F.when(small, F.lit(0.0)).otherwise(F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo"),
        F.when(small, F.lit(100.0)).otherwise(F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi"),
    )


def sigma_limits(measurements: DataFrame) -> DataFrame:
    """Per test: mean -/+ 3 population standard deviations; (0, 100) under 3 values."""
    s = finite_values(measurements).groupBy("test_name").agg(
        F.count("*").alias("n_values"), F.avg("value").alias("m"), F.stddev_pop("value").alias("sd")
    )
    s = all_tests(measurements).join(s, "test_name", "left").withColumn(
        "n_values", F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint")
    )
    small = F.col("n_values") < 3
    return s.select(
        "test_name", "n_values",
        F.when(small, F.lit(0.0)).otherwise(F.col("m") - 3 * F.col("sd")).alias("lo"),
        F.when(small, F.lit(100.0)).otherwise(F.col("m") + 3 * F.col("sd")).alias("hi"),
    )


def number_parsing(texts: DataFrame, col: str = "text") -> DataFrame:
    """The three lenient readings of each text: number, limit (decimal comma) and finite number."""
    n = as_number(col)
    return texts.select(
        F.col(col).alias("text"),
        n.alias("as_number"),
        as_limit(col).alias("as_limit"),
        F.when(is_finite(n), n).alias("as_finite"),
    )
