"""Data-quality rules for order lines and warehouse tables.

Two layers, as a loader needs them. A bad *line* is set aside with the first
rule it breaks and the run goes on. A bad *batch* (a repeated key or a value
too long to store among its valid lines) stops the load before anything is
written. Every rule is a Spark column expression wrapped so that a null
input counts as a failure instead of vanishing from both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from akindo.functions.parsing import parse_int_text, parse_iso_date
from akindo.schema import DEFAULT_RULES, MALFORMED_LINE, ORDER_COLUMNS, ORDER_SCHEMA, OrderRules

# Check names, as reported in rejects and failure cases.
CELL_COUNT = "cell_count"
NOT_NULL = "not_null"
TYPE = "type"
POSITIVE = "positive"
IN_SET = "in_set"

_TEXT_ONLY = ("order_id", "customer_id", "customer_name", "product_name")
_INTEGERS = ("quantity", "unit_price")


def parsed_columns(raw: DataFrame) -> DataFrame:
    """The raw feed plus its parsed cells as ``_quantity``, ``_unit_price``, ``_order_date``."""
    return raw.select(
        "*",
        parse_int_text("quantity").alias("_quantity"),
        parse_int_text("unit_price").alias("_unit_price"),
        parse_iso_date("order_date").alias("_order_date"),
    )


def _in(c: str, values: tuple[str, ...]) -> Column:
    return F.coalesce(F.col(c).isin(*values), F.lit(False))


def _failures(rules: OrderRules) -> list[tuple[str, str, Column]]:
    """(column, check, fails) for every rule, in the order lines are checked."""
    out: list[tuple[str, str, Column]] = []
    for c in ORDER_COLUMNS:
        out.append((c, NOT_NULL, F.col(c).isNull()))
        if c in _INTEGERS:
            out.append((c, TYPE, F.col(f"_{c}").isNull()))
            out.append((c, POSITIVE, F.col(f"_{c}") <= 0))
        elif c == "order_date":
            out.append((c, TYPE, F.col("_order_date").isNull()))
        elif c == "product_id":
            out.append((c, IN_SET, ~_in(c, rules.products)))
        elif c == "status":
            out.append((c, IN_SET, ~_in(c, rules.statuses)))
    return out


def first_failure(rules: OrderRules = DEFAULT_RULES) -> Column:
    """struct(failed_column, check) of the first rule a parsed line breaks, or null."""
    expr = None
    for c, check, fails in _failures(rules):
        hit = F.struct(F.lit(c).alias("failed_column"), F.lit(check).alias("check"))
        expr = F.when(fails, hit) if expr is None else expr.when(fails, hit)
    return expr


def checked_lines(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Raw lines with parsed cells and ``_failure`` (null when the line is valid).

    A line with too many or too few cells fails as a whole: its cells may stand
    in the wrong columns, so its date counts as missing.
    """
    parsed = parsed_columns(raw)
    if MALFORMED_LINE not in raw.columns:
        return parsed.withColumn("_failure", first_failure(rules))
    whole = F.col(MALFORMED_LINE).isNull()
    miscounted = F.struct(F.lit("line").alias("failed_column"), F.lit(CELL_COUNT).alias("check"))
    return parsed.withColumns({
        "_order_date": F.when(whole, F.col("_order_date")),
        "_failure": F.when(whole, first_failure(rules)).otherwise(miscounted),
    })


def malformed_lines(checked: DataFrame) -> DataFrame | None:
    """The lines with too many or too few cells, as text with their file, or ``None`` for a feed that can't have any."""
    if MALFORMED_LINE not in checked.columns:
        return None
    return checked.where(F.col("_failure.check") == CELL_COUNT).select("file_name", "received_at", MALFORMED_LINE)


def typed_from_checked(checked: DataFrame, extra: tuple[str, ...] = ("file_name", "received_at")) -> DataFrame:
    """The typed order columns of checked lines (parsed cells replace their text)."""
    cols = []
    for c in ORDER_COLUMNS:
        if c in ("quantity", "unit_price", "order_date"):
            cols.append(F.col(f"_{c}").alias(c))
        else:
            cols.append(F.col(c))
    return checked.select(*cols, *extra)


def valid_rows(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Feed lines that pass every row rule, typed, repeats kept, text unchanged."""
    checked = checked_lines(raw, rules)
    return typed_from_checked(checked.where(F.col("_failure").isNull()))


def rejected_rows(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Every feed line that breaks a row rule, with its first failing column and check."""
    checked = checked_lines(raw, rules)
    return checked.where(F.col("_failure").isNotNull()).select(
        "order_id", "file_name", "received_at", "_failure.failed_column", "_failure.check"
    )


def check_row_types(raw: DataFrame) -> DataFrame:
    """Per feed line, whether each of the nine fields is present and parses as its type."""
    p = parsed_columns(raw)
    flags = []
    for c in ORDER_COLUMNS:
        ok = F.col(f"_{c}").isNotNull() if c in (*_INTEGERS, "order_date") else F.col(c).isNotNull()
        flags.append(ok.alias(f"{c}_ok"))
    return p.select("order_id", "file_name", "received_at", *flags)


def check_positive(raw: DataFrame) -> DataFrame:
    """Lines whose quantity or unit_price is an integer but not above zero; one row per failing column."""
    p = parsed_columns(raw)
    hits = F.array(
        *[
            F.when(F.col(f"_{c}") <= 0, F.struct(F.lit(c).alias("column"), F.col(f"_{c}").alias("value")))
            for c in _INTEGERS
        ]
    )
    return (
        p.select("order_id", "file_name", F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("h"))
        .select("order_id", "file_name", "h.column", "h.value")
    )


def check_domain(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Lines whose product_id or status is outside its allowed set (null included), with the value."""
    hits = F.array(
        F.when(~_in("product_id", rules.products), F.struct(F.lit("product_id").alias("column"), F.col("product_id").alias("value"))),
        F.when(~_in("status", rules.statuses), F.struct(F.lit("status").alias("column"), F.col("status").alias("value"))),
    )
    return (
        raw.select("order_id", "file_name", F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("h"))
        .select("order_id", "file_name", "h.column", "h.value")
    )


def check_frame_schema(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Per column rule of the batch schema, how many typed lines violate it (only rules with violations).

    One aggregation computes every count in a single pass.
    """
    p = parsed_columns(raw)
    rules_list: list[tuple[str, str, Column]] = []
    for c in ORDER_COLUMNS:
        value = F.col(f"_{c}") if c in (*_INTEGERS, "order_date") else F.col(c)
        rules_list.append((c, "not_null", value.isNull()))
    for c in _INTEGERS:
        rules_list.append((c, "greater_than_0", F.col(f"_{c}") <= 0))
    rules_list.append(("product_id", "isin", F.col("product_id").isNotNull() & ~_in("product_id", rules.products)))
    rules_list.append(("status", "isin", F.col("status").isNotNull() & ~_in("status", rules.statuses)))
    counts = p.agg(*[F.count_if(f).alias(f"r{i}") for i, (_, _, f) in enumerate(rules_list)])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.lit(chk).alias("check"), F.col(f"r{i}").alias("violations"))
            for i, (c, chk, _) in enumerate(rules_list)
        ]
    )
    return counts.select(F.inline(rows)).where(F.col("violations") > 0)


def over_length(typed: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Typed lines with a text value longer than its stored limit: one row per line and column."""
    limits = rules.length_limits
    hits = F.array(
        *[
            F.when(
                F.length(c) > n,
                F.struct(F.lit(c).alias("column"), F.length(c).alias("length"), F.col(c).alias("value")),
            )
            for c, n in limits.items()
        ]
    )
    return typed.select("*", F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("_over"))


def check_storage_constraints(valid: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Valid lines whose values exceed the stored column lengths (characters, not bytes)."""
    return over_length(valid, rules).select("order_id", "file_name", "_over.column", "_over.length")


def check_unique_key(valid: DataFrame, key: str = "order_id") -> DataFrame:
    """Keys occurring more than once among the given lines, with their count."""
    return (
        valid.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def failure_cases(valid: DataFrame, rules: OrderRules = DEFAULT_RULES, key: str = "order_id") -> DataFrame:
    """All batch-level violations of a batch's valid lines as (column, check, failure_case, n_rows).

    A repeated key reports the key; an over-long value reports the value.
    Empty means the batch may load.
    """
    repeated = check_unique_key(valid, key).select(
        F.lit(key).alias("column"),
        F.lit("unique").alias("check"),
        F.col(key).alias("failure_case"),
        F.col("occurrences").alias("n_rows"),
    )
    too_long = (
        over_length(valid, rules)
        .groupBy(F.col("_over.column").alias("column"), F.col("_over.value").alias("failure_case"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("column", F.lit("max_length").alias("check"), "failure_case", "n_rows")
    )
    return repeated.unionByName(too_long)


class Violations(ValueError):
    """A batch broke rules that stop a load; ``violations`` holds them as a DataFrame."""

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


def frame_schema_violations(typed: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Rules of the batch schema a typed frame breaks: (column, check, violations).

    Missing columns or wrong types are reported as ``column_type`` and stop
    the counting; otherwise nulls, positivity and allowed sets are counted in
    one pass. Extra columns pass.
    """
    spark = typed.sparkSession
    wanted = {f.name: f.dataType for f in ORDER_SCHEMA.fields}
    have = {f.name: f.dataType for f in typed.schema.fields}
    wrong = [(c, "column_type", 1) for c, t in wanted.items() if have.get(c) != t]
    if wrong:
        return spark.createDataFrame(wrong, "column string, check string, violations bigint")
    exprs: list[tuple[str, str, Column]] = [(c, "not_null", F.col(c).isNull()) for c in ORDER_COLUMNS]
    exprs += [(c, "greater_than_0", F.col(c) <= 0) for c in _INTEGERS]
    exprs.append(("product_id", "isin", F.col("product_id").isNotNull() & ~_in("product_id", rules.products)))
    exprs.append(("status", "isin", F.col("status").isNotNull() & ~_in("status", rules.statuses)))
    counts = typed.agg(*[F.count_if(f).alias(f"r{i}") for i, (_, _, f) in enumerate(exprs)])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.lit(chk).alias("check"), F.col(f"r{i}").alias("violations"))
            for i, (c, chk, _) in enumerate(exprs)
        ]
    )
    return counts.select(F.inline(rows)).where(F.col("violations") > 0)


def require_frame_schema(typed: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """``typed`` unchanged when it meets the batch schema; else raise ``Violations``."""
    found = frame_schema_violations(typed, rules).cache()
    if not found.isEmpty():
        raise Violations("batch breaks its schema rules", found)
    return typed


def require_loadable(valid: DataFrame, rules: OrderRules = DEFAULT_RULES, key: str = "order_id") -> DataFrame:
    """``valid`` unchanged when its batch has no failure case; else raise ``Violations`` with all of them."""
    found = failure_cases(valid, rules, key).cache()
    if not found.isEmpty():
        raise Violations("batch has repeated keys or values too long to store", found)
    return valid


def check_primary_key(table: DataFrame, key: str = "order_id") -> DataFrame:
    """Offending keys of a table that should be keyed by ``key``: null or repeated, with row counts."""
    return (
        table.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col(key).isNull() | (F.col("rows") > 1))
        .select(
            F.col(key),
            F.when(F.col(key).isNull(), F.lit("null")).otherwise(F.lit("repeated")).alias("problem"),
            "rows",
        )
    )


def _as_is(c: Column) -> Column:
    return c


def check_foreign_keys(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Fact rows whose customer, product or date is missing from its dimension.

    Each reference is checked on the fact's distinct values first (a partial
    aggregation, so a customer holding a large share of the orders is one
    row per task), and only the missing values are joined back to the fact.
    """

    def missing(column: str, dim: DataFrame, dim_column: str, reference: str, as_text) -> DataFrame:
        values = fact.select(column).distinct()
        absent = values.join(dim.select(F.col(dim_column).alias(column)), column, "left_anti")
        return fact.join(absent, column, "left_semi").select(
            "order_id", F.lit(reference).alias("reference"), as_text(F.col(column)).alias("value")
        )

    cust = missing("customer_id", dim_customer, "customer_id", "customer", _as_is)
    prod = missing("product_id", dim_product, "product_id", "product", _as_is)
    dates = missing("order_date", dim_date, "date_id", "date", lambda c: F.date_format(c, "yyyy-MM-dd"))
    return cust.unionByName(prod).unionByName(dates)


def table_violations(table: DataFrame, spec) -> DataFrame:
    """Storage constraints of a table spec that ``table`` breaks: (column, check, rows).

    Not-null and length limits in one aggregation pass; the key in a second.
    """
    exprs: list[tuple[str, str, Column]] = []
    for c in spec.not_null:
        exprs.append((c, "not_null", F.col(c).isNull()))
    for c, n in spec.max_length.items():
        exprs.append((c, "max_length", F.length(c) > n))
    counts = table.agg(*[F.count_if(f).alias(f"r{i}") for i, (_, _, f) in enumerate(exprs)])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.lit(chk).alias("check"), F.col(f"r{i}").alias("rows"))
            for i, (c, chk, _) in enumerate(exprs)
        ]
    )
    flat = counts.select(F.inline(rows)).where(F.col("rows") > 0)
    key = spec.key[0]
    dup = (
        check_primary_key(table, key)
        .groupBy()
        .agg(F.sum("rows").alias("rows"))
        .where(F.col("rows") > 0)
        .select(F.lit(key).alias("column"), F.lit("key").alias("check"), F.col("rows"))
    )
    return flat.unionByName(dup)


__all__ = [
    "check_domain",
    "check_foreign_keys",
    "check_frame_schema",
    "check_positive",
    "check_primary_key",
    "check_row_types",
    "check_storage_constraints",
    "check_unique_key",
    "checked_lines",
    "failure_cases",
    "first_failure",
    "over_length",
    "rejected_rows",
    "table_violations",
    "typed_from_checked",
    "valid_rows",
]


# Reference SQL (DuckDB) for the row and batch rules, over the raw feed table
# ``order_feed`` and the warehouse tables; the tests compare the DataFrame
# versions with it. ``CHECKED_FEED_CTE`` types each line and names its first
# failing rule; receive times are shown in UTC.

CHECKED_FEED_CTE = r"""
WITH typed AS (
  SELECT order_id, customer_id, customer_name, product_id, product_name,
    CASE WHEN regexp_full_match(quantity, '-?[0-9]+(\.0+)?')
         THEN TRY_CAST(regexp_extract(quantity, '^(-?[0-9]+)', 1) AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(unit_price, '-?[0-9]+(\.0+)?')
         THEN TRY_CAST(regexp_extract(unit_price, '^(-?[0-9]+)', 1) AS INTEGER) END AS unit_price,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(order_date AS DATE) END AS order_date,
    status, file_name, timezone('UTC', received_at) AS received_at,
    CAST(timezone('UTC', received_at) AS DATE) AS receive_day,
    quantity AS quantity_text, unit_price AS unit_price_text, order_date AS order_date_text
  FROM order_feed
), checked AS (
  SELECT *, CASE
    WHEN order_id IS NULL THEN 'order_id:not_null'
    WHEN customer_id IS NULL THEN 'customer_id:not_null'
    WHEN customer_name IS NULL THEN 'customer_name:not_null'
    WHEN product_id IS NULL THEN 'product_id:not_null'
    WHEN product_id NOT IN ('P001', 'P002', 'P003', 'P004', 'P005') THEN 'product_id:in_set'
    WHEN product_name IS NULL THEN 'product_name:not_null'
    WHEN quantity_text IS NULL THEN 'quantity:not_null'
    WHEN quantity IS NULL THEN 'quantity:type'
    WHEN quantity <= 0 THEN 'quantity:positive'
    WHEN unit_price_text IS NULL THEN 'unit_price:not_null'
    WHEN unit_price IS NULL THEN 'unit_price:type'
    WHEN unit_price <= 0 THEN 'unit_price:positive'
    WHEN order_date_text IS NULL THEN 'order_date:not_null'
    WHEN order_date IS NULL THEN 'order_date:type'
    WHEN status IS NULL THEN 'status:not_null'
    WHEN status NOT IN ('completed', 'pending', 'cancelled') THEN 'status:in_set'
  END AS failure
  FROM typed
), valid AS (
  SELECT order_id, customer_id, customer_name, product_id, product_name, quantity, unit_price,
         order_date, status, file_name, received_at, receive_day
  FROM checked WHERE failure IS NULL
)
"""

VALID_ROWS_SQL = CHECKED_FEED_CTE + """
SELECT order_id, customer_id, customer_name, product_id, product_name, quantity, unit_price,
       order_date, status, file_name, received_at
FROM valid
"""

REJECTED_ROWS_SQL = CHECKED_FEED_CTE + """
SELECT order_id, file_name, received_at,
       split_part(failure, ':', 1) AS failed_column, split_part(failure, ':', 2) AS "check"
FROM checked WHERE failure IS NOT NULL
"""

CHECK_ROW_TYPES_SQL = CHECKED_FEED_CTE + """
SELECT order_id, file_name, received_at,
  order_id IS NOT NULL AS order_id_ok, customer_id IS NOT NULL AS customer_id_ok,
  customer_name IS NOT NULL AS customer_name_ok, product_id IS NOT NULL AS product_id_ok,
  product_name IS NOT NULL AS product_name_ok, quantity IS NOT NULL AS quantity_ok,
  unit_price IS NOT NULL AS unit_price_ok, order_date IS NOT NULL AS order_date_ok,
  status IS NOT NULL AS status_ok
FROM typed
"""

CHECK_POSITIVE_SQL = CHECKED_FEED_CTE + """
SELECT order_id, file_name, 'quantity' AS "column", quantity AS value FROM typed WHERE quantity <= 0
UNION ALL
SELECT order_id, file_name, 'unit_price' AS "column", unit_price AS value FROM typed WHERE unit_price <= 0
"""

CHECK_DOMAIN_SQL = """
SELECT order_id, file_name, 'product_id' AS "column", product_id AS value FROM order_feed
WHERE product_id IS NULL OR product_id NOT IN ('P001', 'P002', 'P003', 'P004', 'P005')
UNION ALL
SELECT order_id, file_name, 'status' AS "column", status AS value FROM order_feed
WHERE status IS NULL OR status NOT IN ('completed', 'pending', 'cancelled')
"""

CHECK_FRAME_SCHEMA_SQL = CHECKED_FEED_CTE + """
, counts AS (
  SELECT 'order_id' AS "column", 'not_null' AS "check", count_if(order_id IS NULL) AS violations FROM typed
  UNION ALL SELECT 'customer_id', 'not_null', count_if(customer_id IS NULL) FROM typed
  UNION ALL SELECT 'customer_name', 'not_null', count_if(customer_name IS NULL) FROM typed
  UNION ALL SELECT 'product_id', 'not_null', count_if(product_id IS NULL) FROM typed
  UNION ALL SELECT 'product_name', 'not_null', count_if(product_name IS NULL) FROM typed
  UNION ALL SELECT 'quantity', 'not_null', count_if(quantity IS NULL) FROM typed
  UNION ALL SELECT 'unit_price', 'not_null', count_if(unit_price IS NULL) FROM typed
  UNION ALL SELECT 'order_date', 'not_null', count_if(order_date IS NULL) FROM typed
  UNION ALL SELECT 'status', 'not_null', count_if(status IS NULL) FROM typed
  UNION ALL SELECT 'quantity', 'greater_than_0', count_if(quantity <= 0) FROM typed
  UNION ALL SELECT 'unit_price', 'greater_than_0', count_if(unit_price <= 0) FROM typed
  UNION ALL SELECT 'product_id', 'isin',
    count_if(product_id NOT IN ('P001', 'P002', 'P003', 'P004', 'P005')) FROM typed
  UNION ALL SELECT 'status', 'isin', count_if(status NOT IN ('completed', 'pending', 'cancelled')) FROM typed
)
SELECT "column", "check", CAST(violations AS BIGINT) AS violations FROM counts WHERE violations > 0
"""

_LONG_VALUES_CTE = """
, long_values AS (
  SELECT order_id, file_name, receive_day, 'order_id' AS "column", order_id AS value FROM valid WHERE length(order_id) > 20
  UNION ALL SELECT order_id, file_name, receive_day, 'customer_id', customer_id FROM valid WHERE length(customer_id) > 10
  UNION ALL SELECT order_id, file_name, receive_day, 'customer_name', customer_name FROM valid WHERE length(customer_name) > 100
  UNION ALL SELECT order_id, file_name, receive_day, 'product_id', product_id FROM valid WHERE length(product_id) > 10
  UNION ALL SELECT order_id, file_name, receive_day, 'product_name', product_name FROM valid WHERE length(product_name) > 100
  UNION ALL SELECT order_id, file_name, receive_day, 'status', status FROM valid WHERE length(status) > 20
)
"""

CHECK_STORAGE_CONSTRAINTS_SQL = CHECKED_FEED_CTE + _LONG_VALUES_CTE + """
SELECT order_id, file_name, "column", CAST(length(value) AS INTEGER) AS length FROM long_values
"""

# The batch rules take one delivery day; the SQL uses the jobs' default day.
CHECK_UNIQUE_KEY_SQL = CHECKED_FEED_CTE + """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM valid WHERE receive_day = DATE '2025-04-02'
GROUP BY order_id HAVING COUNT(*) > 1
"""

FAILURE_CASES_SQL = CHECKED_FEED_CTE + _LONG_VALUES_CTE + """
SELECT 'order_id' AS "column", 'unique' AS "check", order_id AS failure_case, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM valid WHERE receive_day = DATE '2025-04-02' GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL
SELECT "column", 'max_length', value, CAST(COUNT(*) AS BIGINT)
FROM long_values WHERE receive_day = DATE '2025-04-02' GROUP BY "column", value
"""

# The lines of one delivery day that pass the row rules, kept only when the
# day's batch has no repeated key and no over-long value.
VALIDATED_BATCH_CTE = CHECKED_FEED_CTE + _LONG_VALUES_CTE + """
, batch AS (SELECT * FROM valid WHERE receive_day = DATE '2025-04-02'),
failing AS (
  SELECT 1 FROM batch GROUP BY order_id HAVING COUNT(*) > 1
  UNION ALL SELECT 1 FROM long_values WHERE receive_day = DATE '2025-04-02'
), validated AS (
  SELECT order_id, customer_id, customer_name, product_id, product_name, quantity, unit_price, order_date, status
  FROM batch WHERE NOT EXISTS (SELECT 1 FROM failing)
)
"""

VALIDATE_ORDERS_SQL = VALIDATED_BATCH_CTE + "SELECT * FROM validated"

CHECK_PRIMARY_KEY_SQL = """
SELECT order_id, CASE WHEN order_id IS NULL THEN 'null' ELSE 'repeated' END AS problem,
       CAST(COUNT(*) AS BIGINT) AS "rows"
FROM staging_orders GROUP BY order_id HAVING order_id IS NULL OR COUNT(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT order_id, 'customer' AS reference, customer_id AS value FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = f.customer_id)
UNION ALL
SELECT order_id, 'product', product_id FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id)
UNION ALL
SELECT order_id, 'date', strftime(order_date, '%Y-%m-%d') FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.order_date)
"""
