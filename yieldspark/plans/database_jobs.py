"""Jobs over the test database: load, judge and report. Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldspark.functions import names as nm
from yieldspark.functions.times import day_start, next_day_start
from yieldspark.operators import coverage, devices, utilisation
from yieldspark.operators import drilldown as dd
from yieldspark.operators import kpi
from yieldspark.operators import limits as lim
from yieldspark.operators import metadata as md
from yieldspark.operators import search as srch
from yieldspark.operators import selection as sel
from yieldspark.operators import stats
from yieldspark.operators import status as st
from yieldspark.plans import exports as ex
from yieldspark.plans.site import Site
from yieldspark.schema import MEASUREMENT_COLUMNS, conform, unit_key_text
from yieldspark.sources import database as db
from yieldspark.streaming.live import follow_failures


def read_test_db(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test columns discovered in the wide child tables."""
    board = db.load_board_tables(spark, tables_dir)
    children = board.children if board is not None else {}
    return db.read_test_db(spark, children)


def join_run_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board runs joined to device, tester and child rows (the child cells follow in the unpivot)."""
    board = db.load_board_tables(spark, tables_dir)
    j = db.join_run_tables(board, tests=[])
    return j.select(
        "run_key", "ict_id", "func_id", "prov_id", "sn", "device_sn", "station",
        F.col("run_time"), F.col("server_time"),
    )


def unpivot_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One measurement row per board run row and test column, null cells included."""
    m = db.board_measurements(spark, tables_dir)
    return m.drop("run_time")


def union_station_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the long station tables, tagged with the table name."""
    return db.union_station_tables(db.load_station_tables(spark, tables_dir))


def join_station_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long station rows as measurement rows with station names."""
    return db.station_measurements(spark, tables_dir)


def measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole database as measurement rows, without storing them."""
    return Site(spark, tables_dir).measurements.select(*MEASUREMENT_COLUMNS)


def evaluate_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measurement judged with tester limits, then specified limits."""
    return Site(spark, tables_dir).judged


def unit_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit verdicts: a unit fails if any of its measurements fails."""
    return kpi.unit_status(Site(spark, tables_dir).judged)


def kpi_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units with verdict and representative measurement."""
    return kpi.kpi_units(Site(spark, tables_dir).judged)


def yield_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit yield of the whole database load."""
    return kpi.yield_kpi(kpi.unit_status(Site(spark, tables_dir).judged))


def first_pass_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-pass and final yield per source and week, each device counted once however often it was tested."""
    return kpi.first_pass_yield(kpi.unit_status(Site(spark, tables_dir).judged))


def reference_unit_drift(spark: SparkSession, tables_dir: str, serial: str = "500000000000001") -> DataFrame:
    """Weekly control chart of the reference unit: which station measures a test differently from the line."""
    return stats.reference_unit_drift(Site(spark, tables_dir).measurements, serial)


def device_release_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device with its latest verdict in board, RF and final test; released if it passed all three."""
    return devices.release_list(kpi.unit_status(Site(spark, tables_dir).judged))


def retest_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a failed test passes at the device's next test, per test and station: a sign of false failures."""
    return devices.retest_recovery(Site(spark, tables_dir).judged)


def process_capability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process capability of every test at every station, to find stations that barely hold the specified limits."""
    site = Site(spark, tables_dir)
    return stats.process_capability(site.measurements, site.spec_for(site.measurements))


def limit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tests that pass because nothing limits them, and specified tests that nobody measures."""
    site = Site(spark, tables_dir)
    return coverage.limit_audit(site.measurements, site.spec_entries, site.tester_table)


def skipped_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units that passed although a specified test was never run on them, per test and station."""
    site = Site(spark, tables_dir)
    return coverage.skipped_tests(site.judged, site.spec_for(site.measurements), site.spec_entries)


def tests_failing_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of tests that fail in the same unit more often than chance would have it."""
    return coverage.tests_failing_together(Site(spark, tables_dir).judged)


def tester_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each board tester was busy on each day."""
    site = Site(spark, tables_dir)
    return utilisation.tester_utilisation(site.table("test_runs"), site.table("testers"))


def follow_station_failures(spark: SparkSession, tables_dir: str, results: DataFrame, state_dir: str) -> DataFrame:
    """Failure counts per station and hour of a stream of final-test results, judged with the site's limits."""
    site = Site(spark, tables_dir)

    def judge(rows: DataFrame) -> DataFrame:
        return site.judge(conform(db.join_station_tables(db.union_station_tables({"final_results": rows}), site.table("testers"))))

    return follow_failures(results, judge, state_dir)


def failure_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing measurement rows per test, most first."""
    return kpi.failure_pareto(Site(spark, tables_dir).judged)


def top_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten tests with the most failing rows."""
    return kpi.top_failures(Site(spark, tables_dir).judged, 10)


def failures_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing rows per station with each station's share."""
    return kpi.failures_by_station(Site(spark, tables_dir).judged)


# ---------------------------------------------------------------- database load and searches

def latest_runs(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The newest n board runs (with a device) by start time, then run key, ranked from 1."""
    site = Site(spark, tables_dir)
    runs = site.table("test_runs").join(site.table("devices").select("device_id"), "device_id", "left_semi")
    order = [F.col("start_test").desc_nulls_last(), F.col("run_key").desc()]
    top = runs.select("run_key", "start_test").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "run_key", "start_test")


def load_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts describing a database load: wide rows, test columns per table, rows produced."""
    board = db.load_board_tables(spark, tables_dir)
    cols = db.test_columns(board.children) if board is not None else []
    wide = db.join_run_tables(board, tests=[]).agg(F.count("*").alias("n")) if board is not None else None
    per_table = {name: sum(1 for c in cols if c.table_name == name) for name in db.BOARD_CHILD_TABLES}
    n_cols = len(cols)
    station = db.station_measurements(spark, tables_dir)
    long_rows = station.agg(F.count("*").alias("n")) if station is not None else None
    wide_n = wide.select("n").scalar() if wide is not None else F.lit(0).cast("bigint")
    long_n = long_rows.select("n").scalar() if long_rows is not None else F.lit(0).cast("bigint")
    unpivoted = wide_n * F.lit(n_cols if n_cols else 1)
    metrics = [
        ("wide_rows", wide_n),
        *[(f"{name}_columns", F.lit(v).cast("bigint")) for name, v in per_table.items()],
        ("unpivoted_rows", unpivoted),
        ("long_rows", long_n),
        ("total_rows", unpivoted + long_n),
    ]
    base = spark.range(1)
    return base.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), v.cast("bigint").alias("value")) for k, v in metrics]))
        .alias("m")
    ).select("m.metric", "m.value")


def search(
    spark: SparkSession, tables_dir: str, test_name: str = "vbat_voltage",
    date_from: str = "2026-02-01 00:00:00", date_to_exclusive: str = "2026-02-08 00:00:00",
    min_value: float = 3.2, max_value: float = 3.5,
) -> DataFrame:
    """Database search by test, time window and value range over both branches."""
    f = srch.SearchFilter(
        tests=[test_name], time_from=date_from, time_to=date_to_exclusive, time_to_exclusive=True,
        min_value=min_value, max_value=max_value,
    )
    return srch.search(spark, tables_dir, f)


def load_db_selection(
    spark: SparkSession, tables_dir: str, sources: tuple[str, ...] = ("board", "final_results"),
    tests: tuple[str, ...] = ("vbat_voltage", "lux", "provision_result", "no_such_test"), date_from: int = 20260201, date_to: int = 20260228,
) -> DataFrame:
    """Database measurements of chosen sources, tests and days (both whole days included); unknown tests add nothing."""
    f = srch.SearchFilter(
        sources=list(sources), tests=list(tests), time_from=day_start(date_from), time_to=next_day_start(date_to), time_to_exclusive=True,
    )
    return srch.search(spark, tables_dir, f)


def load_by_end_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board measurements under the second database profile, where a run counts at the time it ended."""
    return db.board_measurements(spark, tables_dir, by_end=True).drop("run_time")


def search_by_serial(spark: SparkSession, tables_dir: str, serial: str = "500000000000001") -> DataFrame:
    """Every database measurement of one device serial (either serial column on board rows)."""
    return srch.search(spark, tables_dir, srch.SearchFilter(serial=serial, serial_any=True))


def search_by_date_range(
    spark: SparkSession, tables_dir: str, time_from: str = "2026-03-01 00:00:00",
    time_to: str = "2026-03-07 23:59:59", station: str = "RF-BOX-01",
) -> DataFrame:
    """Every database measurement in an inclusive time range at one station."""
    return srch.search(spark, tables_dir, srch.SearchFilter(station=station, time_from=time_from, time_to=time_to))


def search_by_station_and_test(
    spark: SparkSession, tables_dir: str, station: str = "PCBA-ICT-03", test_name: str = "v_rail_3v3"
) -> DataFrame:
    """Every database measurement of one test at one station."""
    return srch.search(spark, tables_dir, srch.SearchFilter(station=station, tests=[test_name]))


# ---------------------------------------------------------------- rules and limits

def load_spec_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flattened specification catalog."""
    return Site(spark, tables_dir).spec_entries.drop("catalog_row")


def spec_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Specified limits for every measured test name."""
    site = Site(spark, tables_dir)
    return site.spec_for(site.measurements)


def load_tester_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tester-specific and test-only limit lookups."""
    return Site(spark, tables_dir).tester_table


def resolve_tester_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tester limit applying to each (operation, source, station, test) in the data."""
    site = Site(spark, tables_dir)
    keys = site.measurements.select(*lim.LIMIT_KEY).distinct()
    return lim.resolve_tester_limits(keys, site.tester_table)


def provisioning_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each distinct provisioning cell (raw text and coerced number)."""
    m = db.board_measurements(spark, tables_dir)
    cells = m.where(F.col("origin") == db.PROVISIONING).select("value_raw", "value").distinct()
    return cells.withColumn("status", st.provisioning_status("value"))


def describe_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description of each distinct provisioning cell from the error code table."""
    site = Site(spark, tables_dir)
    prov = site.table(db.PROVISIONING)
    cols = [c for c in db.test_columns({db.PROVISIONING: prov})]
    cells = None
    for c in cols:
        numeric = c.data_type != "string"
        cell = F.col(c.column_name)
        code, _ = db.provisioning_error(cell, numeric)
        part = prov.select(
            (F.lit(None).cast("string") if numeric else cell).alias("cell_text"),
            (cell.cast("double") if numeric else F.lit(None).cast("double")).alias("cell_number"),
            code.alias("code"),
        )
        cells = part if cells is None else cells.unionByName(part)
    cells = cells.distinct()
    out = db.describe_codes(cells, "code", site.table("error_codes"))
    return out.select(
        "cell_text", "cell_number", F.when(F.col("code") != "n/a", F.col("code")).alias("code"), "error_desc"
    )


def display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable label for every measured test name."""
    site = Site(spark, tables_dir)
    return sel.display_names(site.measurements, site.spec_entries)


SELECTION_TESTS = ["vbat_voltage", "charge_current", "lux", "ble_rssi", "humidity", "tx_power_dbm", "usb_enum", "err_missing"]


def selection_limits(spark: SparkSession, tables_dir: str, tests: list[str] | None = None) -> DataFrame:
    """Limits for judging a selection of tests over all non-null stations."""
    site = Site(spark, tables_dir)
    tests = tests or SELECTION_TESTS
    selection = site.measurements.where(F.col("station").isNotNull() & F.col("test_name").isin(tests))
    return lim.selection_limits(selection, tests, site.spec_for(selection))


OVERRIDE_EDITS = [
    ("set", "vbat_voltage", 3.2, 3.5),
    ("set", "lux", 120.0, 400.0),
    ("set", "ble_rssi", -55.0, None),
    ("set", "charge_current", 230.0, 150.0),
    ("remove", "lux"),
]


def apply_limit_overrides(
    spark: SparkSession, tables_dir: str, edits: list[tuple] | None = None, run_id: str = "db-all"
) -> DataFrame:
    """Selection limits with a sequence of user override edits applied; the override set is stored."""
    from yieldspark.plans import overrides as ov
    site = Site(spark, tables_dir)
    store = ov.override_store(spark)
    ov.apply_edits(spark, store, run_id, edits if edits is not None else OVERRIDE_EDITS, replace_all=True)
    current = ov.read_overrides(spark, store, run_id)
    return lim.apply_limit_overrides(selection_limits(spark, tables_dir), current)


def name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three matching keys of every test name in the data and the tester sheet."""
    site = Site(spark, tables_dir)
    names = site.measurements.select(F.col("test_name").alias("name")).unionByName(
        site.table("tester_limits").select(F.col("test_name").alias("name"))
    ).where(F.col("name").isNotNull()).distinct()
    return names.select(
        "name", nm.key_underscore("name").alias("key_a"), nm.key_spaces("name").alias("key_b"),
        nm.key_alnum("name").alias("key_c"),
    )


def lenient_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three lenient number readings of every raw value and limit text."""
    site = Site(spark, tables_dir)
    fr = site.table("final_results")
    tl = site.table("tester_limits")
    texts = (
        fr.select(F.col("value").alias("text"))
        .unionByName(fr.select(F.col("lower_limit").alias("text")))
        .unionByName(fr.select(F.col("upper_limit").alias("text")))
        .unionByName(tl.select(F.col("lower_limit").alias("text")))
        .unionByName(tl.select(F.col("upper_limit").alias("text")))
        .where(F.col("text").isNotNull())
        .distinct()
    )
    return lim.number_parsing(texts)


# ---------------------------------------------------------------- selections and facets

def select_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default selection: the first five tests by name at every non-null station."""
    return sel.select_measurements(Site(spark, tables_dir).measurements)


def tester_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tester kind of every (operation, source) pair."""
    pairs = Site(spark, tables_dir).measurements.select("operation", "source").distinct()
    return pairs.withColumn("kind", sel.tester_kind())


def selection_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facet tree: tester kind, its tests, each test's stations."""
    return sel.selection_facets(Site(spark, tables_dir).measurements)


def facet_options(
    spark: SparkSession, tables_dir: str, kinds: list[str] | None = None, search: str = "rssi",
    chosen_tests: list[str] | None = None,
) -> DataFrame:
    """Tests and stations offered for chosen kinds, a search text and chosen tests."""
    facets = sel.selection_facets(Site(spark, tables_dir).measurements)
    return sel.facet_options(facets, kinds or ["FINAL", "RF BOX"], search, chosen_tests if chosen_tests is not None else ["ble_rssi"])


# Names in the catalog that carry device metadata rather than a measurement.
METADATA_ONLY_NAMES = ["FW_Version_Check", "Chip_ID_Read", "fw_version", "chip_id", "Station_ID", "Fixture_ID", "Operator"]


def analysable_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog names that can be analysed (metadata-only names removed), sorted."""
    return sel.analysable_tests(Site(spark, tables_dir).spec_entries, METADATA_ONLY_NAMES)


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable label of every measured test name."""
    names = Site(spark, tables_dir).measurements.select("test_name").where(F.col("test_name").isNotNull()).distinct()
    return names.withColumn("label", nm.readable_label("test_name"))


def match_serial(spark: SparkSession, tables_dir: str, query: str = "5000000000000") -> DataFrame:
    """Measurements whose serial or second serial contains the query text, ignoring case."""
    return md.match_serial(Site(spark, tables_dir).measurements, query)


def metadata_by_test_name(
    spark: SparkSession, tables_dir: str, key: str = "FW_Version_Check", aliases: list[str] | None = None
) -> DataFrame:
    """Per serial, a metadata field's value found through tiers of test-name matching."""
    return md.metadata_by_test_name(
        Site(spark, tables_dir).measurements, key, aliases if aliases is not None else ["fw_version", "FW_Check"]
    )


# ---------------------------------------------------------------- statistics

def iqr_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact IQR limits per test."""
    return lim.iqr_limits(Site(spark, tables_dir).measurements)


def iqr_limits_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IQR limits per test from approximate quartiles."""
    return lim.iqr_limits_approx(Site(spark, tables_dir).measurements)


def sigma_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean -/+ 3 population standard deviations per test."""
    return lim.sigma_limits(Site(spark, tables_dir).measurements)


def value_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample standard deviation, min and max per test."""
    return stats.value_stats(Site(spark, tables_dir).measurements)


def histogram(spark: SparkSession, tables_dir: str, test_name: str = "charge_current") -> DataFrame:
    """Per-station histogram of one test over 50 shared bins, with its selection limits."""
    site = Site(spark, tables_dir)
    selection = site.measurements.where(F.col("station").isNotNull() & (F.col("test_name") == test_name))
    limits = lim.selection_limits(selection, [test_name], site.spec_for(selection))
    return stats.histogram(site.measurements, test_name, limits)


def pair_tests(spark: SparkSession, tables_dir: str, x: str = "vbat_voltage", y: str = "charge_current") -> DataFrame:
    """Per (sn, station) means of two tests, for scatter plots."""
    return stats.pair_tests(Site(spark, tables_dir).measurements, x, y)


def test_correlation(spark: SparkSession, tables_dir: str, x: str = "vbat_voltage", y: str = "charge_current") -> DataFrame:
    """Pearson correlation of two tests over device-station pairs."""
    return stats.test_correlation(stats.pair_tests(Site(spark, tables_dir).measurements, x, y), x, y)


def dominant_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent unit of each test."""
    return stats.dominant_unit(Site(spark, tables_dir).measurements)


def station_sequence(spark: SparkSession, tables_dir: str, tests: list[str] | None = None) -> DataFrame:
    """Per station and test, judged rows in sequence for run charts."""
    return stats.station_sequence(Site(spark, tables_dir).judged, tests or ["vbat_voltage", "ble_rssi"])


def trend(spark: SparkSession, tables_dir: str, test_name: str = "ble_rssi") -> DataFrame:
    """One test's judged rows in time order."""
    return stats.trend(Site(spark, tables_dir).judged, test_name)


def rejudge_with_derived_limits(spark: SparkSession, tables_dir: str, tests: list[str] | None = None) -> DataFrame:
    """Derive IQR limits over a selection, judge it against them and report unit yield."""
    tests = tests or ["vbat_voltage", "charge_current", "lux", "ble_rssi"]
    site = Site(spark, tables_dir)
    selection = site.measurements.where(F.col("station").isNotNull() & F.col("test_name").isin(tests))
    derived = lim.iqr_limits(selection)
    judged = st.judge_against(selection, derived, "iqr")
    units = kpi.unit_status(judged)
    y = kpi.yield_kpi(units).select("total_units", "ok_units", "nok_units", "yield_pct")
    nok_rows = judged.where(F.col("status") == "NOK").agg(F.count("*")).scalar()
    return y.withColumn("nok_rows", nok_rows)


# ---------------------------------------------------------------- drill-downs

def list_units(spark: SparkSession, tables_dir: str, bucket: str = "nok") -> DataFrame:
    """The first 500 failing units with the full count."""
    return dd.list_units(kpi.kpi_units(Site(spark, tables_dir).judged), bucket)


def list_units_all_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passing, failing and total units in full, so that their counts can be checked against the yield figures."""
    return dd.list_all_units(kpi.kpi_units(Site(spark, tables_dir).judged))


def list_failures(spark: SparkSession, tables_dir: str, test_name: str = "vbat_voltage") -> DataFrame:
    """The first 500 failing rows of one test with error text and the full count."""
    return dd.list_failures(Site(spark, tables_dir).judged, test_name)


def unit_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the first failing unit in the unit list, addressed by its key text."""
    site = Site(spark, tables_dir)
    first = dd.list_units(kpi.kpi_units(site.judged)).where(F.col("rank") == 1)
    key = first.select(unit_key_text().alias("unit_key"))
    return dd.unit_detail(site.judged, key)


# ---------------------------------------------------------------- snapshots and exports

def load_test_db(spark: SparkSession, tables_dir: str, run_id: str = "db-all") -> DataFrame:
    """Load the whole database as one run and store it as that run's snapshot (replacing it)."""
    from yieldspark.plans import runs as rn
    site = Site(spark, tables_dir)
    store = rn.snapshot_store(spark)
    rn.save_runs(site.measurements.withColumn("run_id", F.lit(run_id)), store, [run_id])
    rows = rn.read_runs(spark, store, [run_id])
    return rows.select("run_id", *MEASUREMENT_COLUMNS)


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per station, test and status, written as a summary CSV."""
    summary = kpi.status_summary(Site(spark, tables_dir).judged)
    return ex.write_csv(summary, ex.export_path(spark, "status_summary"), one_file=True)


def export_detail(spark: SparkSession, tables_dir: str, which: str = "nok") -> DataFrame:
    """Detailed export of all judged rows (full mode) under a status filter."""
    judged = ex.status_filter(Site(spark, tables_dir).judged, which)
    return ex.write_csv(judged.select(*ex.DETAIL_COLUMNS), ex.export_path(spark, "detail"))


def export_simple(spark: SparkSession, tables_dir: str, which: str = "all") -> DataFrame:
    """Simple export of the default selection judged with tester, then selection limits."""
    from yieldspark.plans import runs as rn
    site = Site(spark, tables_dir)
    selection = sel.select_measurements(site.measurements)
    tests = [r.test_name for r in sel.default_tests(site.measurements).collect()]
    judged, _ = rn.judge_selection(selection, tests, site.spec_entries, site.tester_table)
    out = ex.status_filter(judged, which).select(*ex.SIMPLE_COLUMNS)
    return ex.write_csv(out, ex.export_path(spark, "simple"))


def export_serial(spark: SparkSession, tables_dir: str, query: str = "5000000000000") -> DataFrame:
    """Every judged measurement of a serial search, preferred columns first."""
    site = Site(spark, tables_dir)
    judged = site.judge(md.match_serial(site.measurements, query))
    out = ex.preferred_order(judged, ex.SERIAL_PREFERRED)
    return ex.write_csv(out, ex.export_path(spark, "serial"))


def isolation_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Limits per test from the min and max of isolation-forest inliers."""
    from yieldspark.operators.isolation import isolation_limits as fit

    return fit(Site(spark, tables_dir).measurements)


# Reference SQL (DuckDB dialect) for the newest 1000 board runs with a device.
LATEST_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_test DESC NULLS LAST, run_key DESC) AS INTEGER) AS rank,
       run_key, start_test
FROM test_runs
WHERE device_id IN (SELECT device_id FROM devices)
ORDER BY start_test DESC NULLS LAST, run_key DESC
LIMIT 1000
"""

# Reference SQL (DuckDB dialect) for the catalog names that can be analysed.
ANALYSABLE_TESTS_SQL = """
WITH names AS (
  SELECT DISTINCT name FROM (
    SELECT unnest(list_transform(tests, lambda x: x.csv_key)) AS name FROM spec_catalog
    UNION ALL
    SELECT unnest(list_transform(tests, lambda x: x.test_name)) AS name FROM spec_catalog
  ) WHERE name IS NOT NULL AND trim(name) <> ''
    AND name NOT IN ('FW_Version_Check', 'Chip_ID_Read', 'fw_version', 'chip_id', 'Station_ID', 'Fixture_ID', 'Operator')
)
SELECT CAST(row_number() OVER (ORDER BY name COLLATE "binary") AS INTEGER) AS rank, name FROM names
"""
