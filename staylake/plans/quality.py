"""Data-quality reports and the warehouse constraint checks.

The reports (``dq_*``) profile the built tables.  The checks (``check_*``)
re-aim database constraints (primary and foreign keys, NOT NULL, row rules and
column types) as table-wide counts of offending rows, so a load can be refused
before anything is written.  Every check reads each table once: a grouped count
for keys, one aggregate of ``count_if`` expressions for the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions import is_valid_money, parse_day
from staylake.plans.cleaning import DAY_SQL, MONEY_SQL
from staylake.plans.warehouse import WAREHOUSE_CTES_SQL, Warehouse, warehouse_query
from staylake.schemas import SMALLINT_MAX, SMALLINT_MIN, WAREHOUSE_TABLES, TableSpec
from staylake.sources.raw import read_raw

# Columns the null report profiles, per table.
PROFILED_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_date": ("date_id", "date"),
    "dim_listing": ("listing_id", "listing_name", "room_type_id", "location_id", "price"),
    "dim_location": ("location_id", "neighbourhood_cleansed", "city"),
    "dim_room_type": ("room_type_id", "room_type"),
    "fact_availability": ("listing_id", "date_id", "available_flag", "booked_flag", "price"),
}

def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _long_counts(df: DataFrame, table: str, counts: dict[str, Column], label: str, value: str) -> DataFrame:
    """One aggregate over ``df`` turned into rows (table_name, label, value)."""
    wide = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts.values())])
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias(label), F.col(f"c{i}").cast("bigint").alias(value))
                                for i, name in enumerate(counts)])).alias("p")
    return wide.select(F.lit(table).alias("table_name"), pairs).select("table_name", f"p.{label}", f"p.{value}")


# ---------------------------------------------------------------- reports

def row_counts_of(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()])


@warehouse_query
def dq_row_counts(wh: Warehouse) -> DataFrame:
    """Row count of each of the five warehouse tables."""
    return row_counts_of(wh.tables())


def null_counts_of(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        _long_counts(tables[t], t, {c: F.count_if(F.col(c).isNull()) for c in cols}, "column_name", "null_count")
        for t, cols in PROFILED_COLUMNS.items()])


@warehouse_query
def dq_null_counts(wh: Warehouse) -> DataFrame:
    """NULL counts for the seventeen profiled columns of the warehouse tables."""
    return null_counts_of(wh.tables())


@warehouse_query
def dq_date_range(wh: Warehouse) -> DataFrame:
    """Earliest and latest night in the date dimension."""
    return wh.dim_date.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def price_stats_of(fact: DataFrame) -> DataFrame:
    """Min, max and mean night price; the mean is exact cents rounded half up (integer arithmetic)."""
    s = fact.agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 (F.sum("price") * 100).cast("decimal(38,0)").alias("_cents"), F.count("price").alias("_n"))
    mean = F.expr("CAST(div(2 * _cents + _n, 2 * _n) AS DOUBLE) / 100")
    return s.select("min_price", "max_price", F.when(F.col("_n") > 0, mean).alias("avg_price"))


@warehouse_query
def dq_price_stats(wh: Warehouse) -> DataFrame:
    """Minimum, maximum and mean night price of the fact, to two decimals."""
    return price_stats_of(wh.fact)


@warehouse_query
def dq_invalid_flags(wh: Warehouse) -> DataFrame:
    """Fact rows whose open and booked flags do not add up to one."""
    return wh.fact.agg(F.count_if(F.col("available_flag") + F.col("booked_flag") != 1)
                       .alias("invalid_flag_rows"))


@warehouse_query
def dq_missing_price(wh: Warehouse) -> DataFrame:
    """Fact rows still without a price after every fill."""
    return wh.fact.agg(F.count_if(F.col("price").isNull()).alias("missing_price_rows"))


# ---------------------------------------------------------------- constraint checks

def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows with a NULL key column plus rows whose non-NULL key occurs more than once."""
    frames = []
    for spec in WAREHOUSE_TABLES:
        if spec.name not in tables:
            continue
        keys = list(spec.key)
        per_key = tables[spec.name].groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        bad = F.when(any_null, F.col("_c")).when(F.col("_c") > 1, F.col("_c")).otherwise(0)
        frames.append(per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations"))
                      .select(F.lit(spec.name).alias("table_name"), F.lit("primary_key").alias("rule"),
                              "violations"))
    return _union(frames)


@warehouse_query
def check_primary_keys(wh: Warehouse) -> DataFrame:
    """Check that the five warehouse keys are unique and never NULL."""
    return primary_key_violations(wh.tables())


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key.

    The child is first reduced to (key, rows) so the anti join runs at key grain,
    not at fact grain.
    """
    frames = []
    for spec in WAREHOUSE_TABLES:
        for column, parent, parent_column in spec.foreign_keys:
            keys = (tables[spec.name].where(F.col(column).isNotNull())
                    .groupBy(column).agg(F.count(F.lit(1)).alias("_c")))
            parents = tables[parent].select(F.col(parent_column).alias(column)).distinct()
            orphans = keys.join(parents, column, "left_anti")
            frames.append(orphans.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("violations"))
                          .select(F.lit(spec.name).alias("child_table"), F.lit(column).alias("child_column"),
                                  F.lit(parent).alias("parent_table"), "violations"))
    return _union(frames)


@warehouse_query
def check_foreign_keys(wh: Warehouse) -> DataFrame:
    """Check that listings and fact rows point at existing parents."""
    return foreign_key_violations(wh.tables())


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for spec in WAREHOUSE_TABLES:
        required = [c.name for c in spec.columns if c.required]
        frames.append(_long_counts(tables[spec.name], spec.name,
                                   {c: F.count_if(F.col(c).isNull()) for c in required},
                                   "column_name", "violations"))
    return _union(frames)


@warehouse_query
def check_not_null(wh: Warehouse) -> DataFrame:
    """Check that every required warehouse column is populated."""
    return not_null_violations(wh.tables())


def row_rules() -> dict[str, Column]:
    """The fact's row rules by name."""
    return {
        "available_flag_in_0_1": F.col("available_flag").isin(0, 1),
        "booked_flag_in_0_1": F.col("booked_flag").isin(0, 1),
        "flags_sum_to_1": (F.col("available_flag") + F.col("booked_flag")) == 1,
    }


def row_rule_violations(fact: DataFrame) -> DataFrame:
    """Rows for which a rule is false; a rule that is unknown (NULL) passes."""
    return _long_counts(fact, "fact_availability", {r: F.count_if(~p) for r, p in row_rules().items()},
                        "rule", "violations")


@warehouse_query
def check_row_rules(wh: Warehouse) -> DataFrame:
    """Check that each fact flag is 0 or 1 and that they add up to 1."""
    return row_rule_violations(wh.fact)


def type_faults(spec: TableSpec) -> dict[tuple[str, str], Column]:
    """When a value breaks its column's type, as (column, rule) -> condition."""
    rules = {}
    for c in spec.columns:
        col = F.col(c.name)
        if c.max_length is not None:
            rules[(c.name, "length")] = F.length(col) > c.max_length
        elif c.type.startswith("decimal"):
            p, s = (int(x) for x in c.type[len("decimal("):-1].split(","))
            rules[(c.name, "precision")] = F.abs(F.round(col, s).cast("double")) >= float(10 ** (p - s))
        elif c.type == "smallint":
            rules[(c.name, "range")] = (col < SMALLINT_MIN) | (col > SMALLINT_MAX)
    return rules


def _type_limits(spec: TableSpec) -> dict[tuple[str, str], Column]:
    return {rule: F.count_if(broken) for rule, broken in type_faults(spec).items()}


def column_type_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Values that do not fit their declared text length, decimal precision or smallint range."""
    frames = []
    for spec in WAREHOUSE_TABLES:
        rules = _type_limits(spec)
        if not rules:
            continue
        wide = tables[spec.name].agg(*[expr.alias(f"c{i}") for i, expr in enumerate(rules.values())])
        pairs = F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                     F.col(f"c{i}").cast("bigint").alias("violations"))
            for i, (col, rule) in enumerate(rules)])).alias("p")
        frames.append(wide.select(F.lit(spec.name).alias("table_name"), pairs)
                      .select("table_name", "p.column_name", "p.rule", "p.violations"))
    return _union(frames)


@warehouse_query
def check_column_types(wh: Warehouse) -> DataFrame:
    """Check that values fit their declared types, using values before any narrowing cast."""
    return column_type_violations(wh.unnarrowed_tables())


def _dimension_violations(tables: dict[str, DataFrame], unnarrowed: dict[str, DataFrame]) -> DataFrame:
    """Key, reference, required-value and type checks of the four dimensions."""
    dims = {k: v for k, v in tables.items() if k != "fact_availability"}
    pk = primary_key_violations(dims)
    frames = [pk.select("table_name", "rule", F.lit(None).cast("string").alias("detail"), "violations")]
    for spec in WAREHOUSE_TABLES:
        if spec.name not in dims:
            continue
        for column, parent, parent_column in spec.foreign_keys:
            keys = dims[spec.name].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
            parents = tables[parent].select(F.col(parent_column).alias(column)).distinct()
            frames.append(keys.join(parents, column, "left_anti")
                          .agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("violations"))
                          .select(F.lit(spec.name).alias("table_name"), F.lit("foreign_key").alias("rule"),
                                  F.lit(f"{column} -> {parent}").alias("detail"), "violations"))
        required = {c.name: F.count_if(F.col(c.name).isNull()) for c in spec.columns if c.required}
        frames.append(_long_counts(dims[spec.name], spec.name, required, "detail", "violations")
                      .select("table_name", F.lit("not_null").alias("rule"), "detail", "violations"))
        rules = _type_limits(spec)
        if rules:
            frames.append(_long_counts(unnarrowed[spec.name], spec.name,
                                       {col: expr for (col, _), expr in rules.items()}, "detail", "violations")
                          .select("table_name", F.lit("column_type").alias("rule"), "detail", "violations"))
    return _union(frames)


def fact_violations(fact: DataFrame, dim_listing: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every fact check in two passes over the fact.

    One grouped count per (listing, night) gives the key check and, reduced
    further per listing and per date, both reference checks; one aggregate
    gives the required values, the row rules and the type limits.
    """
    per_key = fact.groupBy("listing_id", "date_id").agg(F.count(F.lit(1)).alias("_c"))
    any_null = F.col("listing_id").isNull() | F.col("date_id").isNull()
    pk = per_key.agg(F.coalesce(F.sum(F.when(any_null, F.col("_c")).when(F.col("_c") > 1, F.col("_c"))
                                      .otherwise(0)), F.lit(0)).cast("bigint").alias("violations")) \
        .select(F.lit("fact_availability").alias("table_name"), F.lit("primary_key").alias("rule"),
                F.lit(None).cast("string").alias("detail"), "violations")
    frames = [pk]
    for column, parent_table in (("listing_id", dim_listing), ("date_id", dim_date)):
        keys = per_key.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum("_c").alias("_c"))
        parents = parent_table.select(column).distinct()
        name = "dim_listing" if column == "listing_id" else "dim_date"
        frames.append(keys.join(parents, column, "left_anti")
                      .agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("violations"))
                      .select(F.lit("fact_availability").alias("table_name"), F.lit("foreign_key").alias("rule"),
                              F.lit(f"{column} -> {name}").alias("detail"), "violations"))
    spec = WAREHOUSE_TABLES[-1]
    counts: dict[str, Column] = {}
    labels: dict[str, tuple[str, str]] = {}
    for c in spec.columns:
        if c.required:
            counts[f"nn_{c.name}"] = F.count_if(F.col(c.name).isNull())
            labels[f"nn_{c.name}"] = ("not_null", c.name)
    for rule, ok in row_rules().items():
        counts[f"rr_{rule}"] = F.count_if(~ok)
        labels[f"rr_{rule}"] = (rule, None)
    for (col, _), expr in _type_limits(spec).items():
        counts[f"ct_{col}"] = expr
        labels[f"ct_{col}"] = ("column_type", col)
    wide = fact.agg(*[e.alias(k) for k, e in counts.items()])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(labels[k][0]).alias("rule"), F.lit(labels[k][1]).cast("string").alias("detail"),
                 F.col(k).cast("bigint").alias("violations")) for k in counts])).alias("p")
    frames.append(wide.select(F.lit("fact_availability").alias("table_name"), pairs)
                  .select("table_name", "p.rule", "p.detail", "p.violations"))
    return _union(frames)


def all_violations(tables: dict[str, DataFrame], unnarrowed: dict[str, DataFrame]) -> DataFrame:
    """Every constraint check as (table_name, rule, detail, violations) rows."""
    return _dimension_violations(tables, unnarrowed).unionByName(
        fact_violations(tables["fact_availability"], tables["dim_listing"], tables["dim_date"]))


# ---------------------------------------------------------------- raw parse failures

# (table, column, kind) checked for parse failures.
PARSED_RAW_COLUMNS: tuple[tuple[str, str, str], ...] = (
    ("listings", "price", "money"),
    ("calendar", "date", "date"),
    ("calendar", "available", "availability"),
    ("calendar", "price", "money"),
    ("reviews", "date", "date"),
    ("calendar_updates", "date", "date"),
    ("calendar_updates", "available", "availability"),
    ("calendar_updates", "price", "money"),
)


def _parses(kind: str, c: Column) -> Column:
    if kind == "money":
        return is_valid_money(c)
    if kind == "date":
        return parse_day(c).isNotNull()
    return c.isin("t", "f")


def parse_failures_of(raw: dict[str, DataFrame]) -> DataFrame:
    """Distinct raw values that fail to parse, with their row counts, per table and column.

    Each table is scanned once: its checked columns become (column, value)
    pairs, failing pairs are kept and counted with map-side partial aggregation.
    """
    frames = []
    for table in dict.fromkeys(t for t, _, _ in PARSED_RAW_COLUMNS):
        checks = [(col, kind) for t, col, kind in PARSED_RAW_COLUMNS if t == table]
        pairs = F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.col(col).alias("raw_value"),
                     _parses(kind, F.col(col)).alias("ok")) for col, kind in checks])).alias("p")
        failing = (raw[table].select(pairs).select("p.*")
                   .where(F.col("raw_value").isNotNull() & ~F.col("ok")))
        frames.append(failing.select(F.lit(table).alias("table_name"), "column_name", "raw_value"))
    return _union(frames).groupBy("table_name", "column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("row_count"))


def raw_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw money, date and availability values that fail to parse, per table and column."""
    tables = {t: read_raw(spark, source_dir, t) for t, _, _ in PARSED_RAW_COLUMNS}
    return parse_failures_of(tables)


# ---------------------------------------------------------------- reference SQL

DQ_ROW_COUNTS_SQL = f"""WITH {WAREHOUSE_CTES_SQL}
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_room_type', count(*) FROM dim_room_type
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_listing', count(*) FROM dim_listing
UNION ALL SELECT 'fact_availability', count(*) FROM fact_availability"""

DQ_NULL_COUNTS_SQL = f"WITH {WAREHOUSE_CTES_SQL}\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS null_count FROM {t}"
    for t, cols in PROFILED_COLUMNS.items() for c in cols)

DQ_DATE_RANGE_SQL = f"WITH {WAREHOUSE_CTES_SQL}\nSELECT min(date) AS min_date, max(date) AS max_date FROM dim_date"

DQ_PRICE_STATS_SQL = f"""WITH {WAREHOUSE_CTES_SQL}
SELECT min(price) AS min_price, max(price) AS max_price,
       CAST((CAST(sum(price) * 100 AS HUGEINT) * 2 + count(price)) // (2 * nullif(count(price), 0)) AS DOUBLE) / 100
         AS avg_price
FROM fact_availability"""

DQ_INVALID_FLAGS_SQL = f"""WITH {WAREHOUSE_CTES_SQL}
SELECT count(*) FILTER (WHERE available_flag + booked_flag <> 1) AS invalid_flag_rows FROM fact_availability"""

DQ_MISSING_PRICE_SQL = f"""WITH {WAREHOUSE_CTES_SQL}
SELECT count(*) FILTER (WHERE price IS NULL) AS missing_price_rows FROM fact_availability"""


def _pk_sql(spec) -> str:
    keys = ", ".join(spec.key)
    any_null = " OR ".join(f"{k} IS NULL" for k in spec.key)
    return (f"SELECT '{spec.name}' AS table_name, 'primary_key' AS rule, "
            f"CAST(coalesce(sum(CASE WHEN {any_null} THEN c WHEN c > 1 THEN c ELSE 0 END), 0) AS BIGINT) AS violations "
            f"FROM (SELECT {keys}, count(*) AS c FROM {spec.name} GROUP BY ALL)")


CHECK_PRIMARY_KEYS_SQL = f"WITH {WAREHOUSE_CTES_SQL}\n" + "\nUNION ALL ".join(_pk_sql(s) for s in WAREHOUSE_TABLES)

CHECK_FOREIGN_KEYS_SQL = f"WITH {WAREHOUSE_CTES_SQL}\n" + "\nUNION ALL ".join(
    f"SELECT '{s.name}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table, "
    f"count(*) AS violations FROM {s.name} c WHERE c.{col} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
    for s in WAREHOUSE_TABLES for col, parent, pcol in s.foreign_keys)

CHECK_NOT_NULL_SQL = f"WITH {WAREHOUSE_CTES_SQL}\n" + "\nUNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, '{c.name}' AS column_name, count(*) - count({c.name}) AS violations "
    f"FROM {s.name}" for s in WAREHOUSE_TABLES for c in s.columns if c.required)

CHECK_ROW_RULES_SQL = f"""WITH {WAREHOUSE_CTES_SQL}
SELECT 'fact_availability' AS table_name, 'available_flag_in_0_1' AS rule,
       count(*) FILTER (WHERE NOT (available_flag IN (0, 1))) AS violations FROM fact_availability
UNION ALL SELECT 'fact_availability', 'booked_flag_in_0_1',
       count(*) FILTER (WHERE NOT (booked_flag IN (0, 1))) FROM fact_availability
UNION ALL SELECT 'fact_availability', 'flags_sum_to_1',
       count(*) FILTER (WHERE available_flag + booked_flag <> 1) FROM fact_availability"""


def _type_sql(spec, source: str) -> list[str]:
    out = []
    for c in spec.columns:
        if c.max_length is not None:
            rule, cond = "length", f"length({c.name}) > {c.max_length}"
        elif c.type.startswith("decimal"):
            p, s = (int(x) for x in c.type[len("decimal("):-1].split(","))
            value = f"CAST(CAST({c.name} AS VARCHAR) AS DECIMAL(38,17))"
            rule, cond = "precision", f"abs(round({value}, {s})) >= {10 ** (p - s)}"
        elif c.type == "smallint":
            rule, cond = "range", f"({c.name} < {SMALLINT_MIN} OR {c.name} > {SMALLINT_MAX})"
        else:
            continue
        out.append(f"SELECT '{spec.name}' AS table_name, '{c.name}' AS column_name, '{rule}' AS rule, "
                   f"count(*) FILTER (WHERE {cond}) AS violations FROM {source}")
    return out


# Before narrowing casts: listing measures and coordinates as cleaned.
_UNNARROWED_SQL = f"""{WAREHOUSE_CTES_SQL},
raw_dim_location AS (
  SELECT DISTINCT location_id, neighbourhood_cleansed, neighbourhood_group_cleansed, city, state, zipcode,
         country, latitude, longitude FROM located
),
raw_dim_listing AS (
  SELECT l.id AS listing_id, l.host_name, l.property_type, l.accommodates, l.bathrooms, l.bedrooms, l.beds,
         l.bed_type, l.price, l.review_scores_rating, l.reviews_per_month FROM located l
)"""

_TYPE_SOURCES = {"dim_location": "raw_dim_location", "dim_listing": "raw_dim_listing"}

CHECK_COLUMN_TYPES_SQL = f"WITH {_UNNARROWED_SQL}\n" + "\nUNION ALL ".join(
    q for s in WAREHOUSE_TABLES for q in _type_sql(s, _TYPE_SOURCES.get(s.name, s.name)))


def _raw_failure_sql(table: str, col: str, kind: str) -> str:
    if kind == "money":
        fails = f"{MONEY_SQL.format(col)} IS NULL"
    elif kind == "date":
        fails = f"({DAY_SQL.format(col)}) IS NULL"
    else:
        fails = f"{col} NOT IN ('t', 'f')"
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS raw_value, count(*) AS row_count "
            f"FROM {table} WHERE {col} IS NOT NULL AND {fails} GROUP BY {col}")


RAW_PARSE_FAILURES_SQL = "\nUNION ALL ".join(_raw_failure_sql(*t) for t in PARSED_RAW_COLUMNS)

