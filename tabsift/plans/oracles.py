"""Reference SQL (DuckDB dialect) stating what the subscriber jobs return.

Each constant is one self-contained query over tables registered under their
own names (``subscriber_rows``, ``column_roles``, ``export_files``,
``export_lines``). They restate each definition independently of the Spark
plans (plain GROUP BY, window ranks, scalar subqueries) and serve as test
oracles; jobs whose result SQL cannot state (chi-square p-values, model fits,
CSV parsing, streams) have none.

The texts are assembled from a few shared pieces: the number-text pattern
and the cleaning recipe as common table expressions.
"""

from __future__ import annotations

# Subscriber table columns in order, and their roles in the study.
COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService",
    "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Label",
]
IDENTIFIER = "customerID"
LABEL = "Label"
NUMERIC = ["tenure", "MonthlyCharges", "TotalCharges"]
MODE_COLUMNS = ["SeniorCitizen"]
BOUND = ("SeniorCitizen", 14)
CLEAN_COLUMNS = [c for c in COLUMNS if c != IDENTIFIER]
TEXT = [c for c in CLEAN_COLUMNS if c not in NUMERIC]
FEATURE_TEXT = [c for c in TEXT if c != LABEL]
HEADER = ",".join(COLUMNS)

_FULL = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_CORE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _q(c: str) -> str:
    return f'"{c}"'


def num(expr: str, dtype: str = "DOUBLE") -> str:
    """SQL for the number a text holds, NULL when it does not parse."""
    return (f"(CASE WHEN regexp_full_match({expr}, '{_FULL}') "
            f"THEN CAST(regexp_extract({expr}, '{_CORE}', 0) AS {dtype}) END)")


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _mode(table: str, c: str) -> str:
    return f"(SELECT {_q(c)} FROM {table} WHERE {_q(c)} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


_ALL_NULL = " AND ".join(f"{_q(c)} IS NULL" for c in CLEAN_COLUMNS)
_FILL_EXPRS = ",\n  ".join(
    (f"{_mode('l', c)} AS {_q(c)}" if c in MODE_COLUMNS
     else f"round(avg({num(_q(c))}), 1) AS {_q(c)}" if c in NUMERIC
     else f"max({_q(c)}) AS {_q(c)}")
    for c in CLEAN_COLUMNS
)
_IMPUTED_EXPRS = ",\n  ".join(
    (f"CAST(coalesce({num('l.' + _q(c), 'FLOAT')}, CAST(f.{_q(c)} AS FLOAT)) AS FLOAT) AS {_q(c)}" if c in NUMERIC
     else f"coalesce(l.{_q(c)}, f.{_q(c)}) AS {_q(c)}")
    for c in CLEAN_COLUMNS
)

# The cleaning recipe: labelled -> l (distinct, identifier dropped) -> imputed -> cleaned; plus baseline.
RECIPE_CTE = f"""WITH labelled AS (
  SELECT * FROM subscriber_rows WHERE {_q(LABEL)} IS NOT NULL
), l AS (
  SELECT DISTINCT * EXCLUDE ({_q(IDENTIFIER)}) FROM labelled WHERE NOT ({_ALL_NULL})
), f AS (
  SELECT
  {_FILL_EXPRS}
  FROM l
), imputed AS (
  SELECT DISTINCT
  {_IMPUTED_EXPRS}
  FROM l CROSS JOIN f
), cleaned AS (
  SELECT * FROM imputed WHERE {num(_q(BOUND[0]))} < {BOUND[1]}
), baseline AS (
  SELECT {", ".join((num(_q(c), "FLOAT") + " AS " + _q(c)) if c in NUMERIC else _q(c) for c in COLUMNS)}
  FROM subscriber_rows
  WHERE {" AND ".join(f"{_q(c)} IS NOT NULL" for c in COLUMNS)}
    AND {" AND ".join(num(_q(c)) + " IS NOT NULL" for c in NUMERIC)}
)
"""


def _null_profile(table: str, cols: list[str]) -> str:
    return _union([f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_q(c)} IS NULL) AS n_null FROM {table}"
                   for c in cols])


def _category_profile(table: str, cols: list[str]) -> str:
    return _union([f"SELECT '{c}' AS \"column\", {_q(c)} AS value, count(*) AS n FROM {table} GROUP BY {_q(c)}"
                   for c in cols])


def _sorted_counts(table: str, c: str) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY n, value NULLS FIRST) AS INTEGER) AS position, value, n "
            f"FROM (SELECT {_q(c)} AS value, count(*) AS n FROM {table} GROUP BY 1)")


def _dictionary(table: str, cols: list[str]) -> str:
    counts = _union([f"SELECT '{c}' AS \"column\", {_q(c)} AS value, count(*) AS n FROM {table} "
                     f"WHERE {_q(c)} IS NOT NULL GROUP BY {_q(c)}" for c in cols])
    return (f"SELECT \"column\", value, n, CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY n DESC, value) - 1 "
            f"AS DOUBLE) AS idx FROM ({counts})")


def _pearson(table: str, cols: list[str], triangle: bool) -> str:
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if triangle and not i > j:
                continue
            x, y = f"CAST({_q(a)} AS DOUBLE)", f"CAST({_q(b)} AS DOUBLE)"
            r = f"regr_sxy({x}, {y}) / NULLIF(sqrt(regr_sxx({x}, {y}) * regr_syy({x}, {y})), 0)"
            rows.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM {table}")
    return _union(rows)


def _indexed(table: str, cols: list[str], keep: list[str]) -> str:
    """``table`` with each of ``cols`` replaced by its frequency index (same name)."""
    joins = []
    sel = [f"t.{_q(k)}" for k in keep]
    for i, c in enumerate(cols):
        joins.append(f"LEFT JOIN (SELECT value, idx FROM d WHERE \"column\" = '{c}') d{i} ON t.{_q(c)} = d{i}.value")
        sel.append(f"d{i}.idx AS {_q(c)}")
    return f"SELECT {', '.join(sel)} FROM {table} t " + " ".join(joins)


NULL_PROFILE_RAW_SQL = _null_profile("subscriber_rows", COLUMNS)
NULL_PROFILE_CLEANED_SQL = RECIPE_CTE + _null_profile("imputed", CLEAN_COLUMNS)
NULL_PROFILE_BASELINE_SQL = RECIPE_CTE + _null_profile("baseline", COLUMNS)
SELECT_COLUMNS_SQL = "SELECT Label, Contract, tenure FROM subscriber_rows"
DROP_COLUMNS_SQL = f"SELECT * EXCLUDE ({IDENTIFIER}) FROM subscriber_rows"
DROP_UNLABELED_SQL = f"SELECT * FROM subscriber_rows WHERE {LABEL} IS NOT NULL"
DROP_EMPTY_ROWS_SQL = ("SELECT gender, Dependents, tenure FROM subscriber_rows "
                       "WHERE NOT (gender IS NULL AND Dependents IS NULL AND tenure IS NULL)")
DROP_INCOMPLETE_ROWS_SQL = ("SELECT * FROM subscriber_rows WHERE "
                            + " AND ".join(f"{_q(c)} IS NOT NULL" for c in COLUMNS))
CAST_NUMERIC_SQL = "SELECT " + ", ".join(
    (num(_q(c), "FLOAT") + " AS " + _q(c)) if c in NUMERIC else _q(c) for c in COLUMNS) + " FROM subscriber_rows"
FILTER_BELOW_SQL = f"SELECT * FROM subscriber_rows WHERE {num(_q(BOUND[0]))} < {BOUND[1]}"
FILL_CONSTANT_SQL = "SELECT " + ", ".join(
    f"coalesce({_q(c)}, 'Unknown') AS {_q(c)}" if c in ("gender", "Contract") else _q(c) for c in COLUMNS
) + " FROM subscriber_rows"
IMPUTE_MAX_SQL = "SELECT " + ", ".join(
    f"coalesce({_q(c)}, (SELECT max({_q(c)}) FROM subscriber_rows)) AS {_q(c)}"
    if c in FEATURE_TEXT and c not in MODE_COLUMNS else _q(c) for c in COLUMNS
) + " FROM subscriber_rows"
IMPUTE_MEAN_SQL = "SELECT " + ", ".join(
    f"coalesce({num(_q(c), 'FLOAT')}, (SELECT CAST(round(avg({num(_q(c))}), 1) AS FLOAT) FROM subscriber_rows)) "
    f"AS {_q(c)}" if c in NUMERIC else _q(c) for c in COLUMNS
) + " FROM subscriber_rows"
IMPUTE_MODE_SQL = "SELECT " + ", ".join(
    f"coalesce({_q(c)}, {_mode('subscriber_rows', c)}) AS {_q(c)}" if c in MODE_COLUMNS else _q(c) for c in COLUMNS
) + " FROM subscriber_rows"
IMPUTE_FILL_VALUES_SQL = RECIPE_CTE + _union([
    (f"SELECT '{c}' AS \"column\", 'mean' AS strategy, "
     f"CAST(CAST(round(avg({num(_q(c))}), 1) AS DECIMAL(38,1)) AS VARCHAR) AS fill_value, "
     f"count(*) FILTER (WHERE {num(_q(c))} IS NULL) AS n_missing FROM l") if c in NUMERIC else
    (f"SELECT '{c}' AS \"column\", 'mode' AS strategy, {_mode('l', c)} AS fill_value, "
     f"count(*) FILTER (WHERE {_q(c)} IS NULL) AS n_missing FROM l") if c in MODE_COLUMNS else
    (f"SELECT '{c}' AS \"column\", 'max' AS strategy, max({_q(c)}) AS fill_value, "
     f"count(*) FILTER (WHERE {_q(c)} IS NULL) AS n_missing FROM l")
    for c in CLEAN_COLUMNS
])
_LACKS = {c: f"{num('l.' + _q(c)) if c in NUMERIC else 'l.' + _q(c)} IS NULL AND f.{_q(c)} IS NOT NULL" for c in CLEAN_COLUMNS}
_FILL_TEXT = {c: f"CAST(CAST(f.{_q(c)} AS DECIMAL(38,1)) AS VARCHAR)" if c in NUMERIC else f"f.{_q(c)}" for c in CLEAN_COLUMNS}
FILL_IMPACT_SQL = RECIPE_CTE + f""", merged AS (
  SELECT {", ".join(f"bool_and(lacks_{i}) AS lacks_{i}" for i in range(len(CLEAN_COLUMNS)))}
  FROM (SELECT {_IMPUTED_EXPRS}, {", ".join(f"{_LACKS[c]} AS lacks_{i}" for i, c in enumerate(CLEAN_COLUMNS))} FROM l CROSS JOIN f)
  WHERE {num(_q(BOUND[0]))} < {BOUND[1]}
  GROUP BY {", ".join(_q(c) for c in CLEAN_COLUMNS)}
)
""" + _union([
    f"SELECT '{c}' AS \"column\", (SELECT {_FILL_TEXT[c]} FROM f) AS fill_value, "
    f"count(*) FILTER (WHERE lacks_{i}) AS n_filled, count(*) AS n_rows FROM merged"
    for i, c in enumerate(CLEAN_COLUMNS)])
DEDUPLICATE_SQL = "SELECT DISTINCT * FROM subscriber_rows"
COLUMN_MAX_SQL = _union([f"SELECT '{c}' AS \"column\", max({_q(c)}) AS max_value FROM subscriber_rows" for c in COLUMNS])
COLUMN_MEAN_SQL = _union([
    f"SELECT '{c}' AS \"column\", count({num(_q(c))}) AS n_values, avg({num(_q(c))}) AS mean, "
    f"round(avg({num(_q(c))}), 1) AS mean_1dp FROM subscriber_rows" for c in NUMERIC
])
VALUE_COUNTS_SQL = "SELECT Contract AS value, count(*) AS n FROM subscriber_rows GROUP BY 1"
VALUE_COUNTS_SORTED_SQL = _sorted_counts("subscriber_rows", "SeniorCitizen")
MOST_FREQUENT_SQL = _union([
    f"SELECT '{c}' AS \"column\", x.v AS value, coalesce(x.n, 0) AS n FROM (SELECT 1) one LEFT JOIN "
    f"(SELECT {_q(c)} AS v, count(*) AS n FROM subscriber_rows WHERE {_q(c)} IS NOT NULL "
    f"GROUP BY 1 ORDER BY n DESC, v LIMIT 1) x ON true" for c in COLUMNS
])
CATEGORY_PROFILE_RAW_SQL = _category_profile("subscriber_rows", TEXT)
CATEGORY_PROFILE_SQL = RECIPE_CTE + _category_profile("imputed", TEXT)
UNPARSABLE_NUMERIC_VALUES_SQL = _union([
    f"SELECT '{c}' AS \"column\", {_q(c)} AS value, count(*) AS n FROM subscriber_rows "
    f"WHERE {_q(c)} IS NOT NULL AND NOT regexp_full_match({_q(c)}, '{_FULL}') GROUP BY {_q(c)}" for c in NUMERIC
])
CLEAN_TABLE_SQL = RECIPE_CTE + "SELECT * FROM cleaned"
BASELINE_TABLE_SQL = RECIPE_CTE + "SELECT * FROM baseline"
CONTRACT_COUNTS_CLEANED_SQL = RECIPE_CTE + "SELECT Contract, count(*) AS n FROM imputed GROUP BY 1"
CLEANING_STAGE_COUNTS_SQL = RECIPE_CTE + _union([
    "SELECT 'raw' AS stage, count(*) AS n FROM subscriber_rows",
    "SELECT 'labelled', count(*) FROM labelled",
    "SELECT 'deduplicated', count(*) FROM l",
    "SELECT 'imputed', count(*) FROM imputed",
    "SELECT 'cleaned', count(*) FROM cleaned",
    "SELECT 'baseline', count(*) FROM baseline",
])
SENIOR_COUNTS_AROUND_FILTER_SQL = RECIPE_CTE + _union([
    f"SELECT 'before' AS stage, * FROM ({_sorted_counts('imputed', 'SeniorCitizen')})",
    f"SELECT 'after' AS stage, * FROM ({_sorted_counts('cleaned', 'SeniorCitizen')})",
])
LABEL_RATE_BY_CATEGORY_SQL = RECIPE_CTE + (
    ", pos AS (SELECT Label AS p FROM cleaned GROUP BY 1 ORDER BY count(*), Label DESC LIMIT 1)\n"
    + _union([
        f"SELECT '{c}' AS \"column\", {_q(c)} AS value, (SELECT p FROM pos) AS positive_label, count(*) AS n, "
        f"count(*) FILTER (WHERE Label = (SELECT p FROM pos)) AS n_positive, "
        f"CAST(count(*) FILTER (WHERE Label = (SELECT p FROM pos)) AS DOUBLE) / count(*) AS rate "
        f"FROM cleaned GROUP BY {_q(c)}" for c in FEATURE_TEXT
    ])
)
INDEX_CATEGORIES_SQL = RECIPE_CTE + _dictionary("cleaned", TEXT)
INDEX_IDENTIFIER_SQL = RECIPE_CTE + (
    f"SELECT value, n, idx FROM ({_dictionary('baseline', [IDENTIFIER])})"
)
WITH_LABEL_INDEX_SQL = RECIPE_CTE + (
    f", d AS ({_dictionary('cleaned', [LABEL])})\n"
    f"SELECT t.*, d.idx AS LabelInd FROM cleaned t LEFT JOIN d ON t.Label = d.value"
)
ASSEMBLE_SQL = RECIPE_CTE + (
    f"SELECT {IDENTIFIER}, [" + ", ".join(f"CAST({_q(c)} AS DOUBLE)" for c in NUMERIC) + "] AS features FROM baseline"
)
CORR_NUMERIC_SQL = RECIPE_CTE + (
    f", d AS ({_dictionary('cleaned', [LABEL])}),\n"
    f"x AS (SELECT {', '.join('t.' + _q(c) for c in NUMERIC)}, d.idx AS Label FROM cleaned t "
    f"LEFT JOIN d ON t.Label = d.value)\n" + _pearson("x", [*NUMERIC, LABEL], False)
)
CORR_NUMERIC_PAIRS_SQL = CORR_NUMERIC_SQL.replace(
    _pearson("x", [*NUMERIC, LABEL], False), _pearson("x", [*NUMERIC, LABEL], True))
CORR_CATEGORICAL_SQL = RECIPE_CTE + (
    f", d AS ({_dictionary('cleaned', TEXT)}),\n"
    f"x AS ({_indexed('cleaned', TEXT, [])})\n" + _pearson("x", TEXT, False)
)
CORR_CATEGORICAL_PAIRS_SQL = CORR_CATEGORICAL_SQL.replace(_pearson("x", TEXT, False), _pearson("x", TEXT, True))
AUC_PREDICTION_SQL = RECIPE_CTE + (
    f", d AS ({_dictionary('cleaned', [LABEL])}),\n"
    "x AS (SELECT d.idx AS y, CASE WHEN t.Contract = 'Month-to-month' THEN 1.0 ELSE 0.0 END AS p "
    "FROM cleaned t LEFT JOIN d ON t.Label = d.value),\n"
    "s AS (SELECT count(*) FILTER (WHERE y = 1) AS n_positive, count(*) FILTER (WHERE y = 0) AS n_negative, "
    "count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn FROM x)\n"
    "SELECT n_positive, n_negative, tp / NULLIF(n_positive, 0)::DOUBLE AS tpr, tn / NULLIF(n_negative, 0)::DOUBLE AS tnr, "
    "(tp / NULLIF(n_positive, 0)::DOUBLE + tn / NULLIF(n_negative, 0)::DOUBLE) / 2 AS auc FROM s"
)
AUC_PROBABILITY_SQL = RECIPE_CTE + (
    f", d AS ({_dictionary('cleaned', [LABEL])}),\n"
    "x AS (SELECT d.idx AS y, -CAST(t.tenure AS DOUBLE) AS s FROM cleaned t LEFT JOIN d ON t.Label = d.value),\n"
    "g AS (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM x GROUP BY s),\n"
    "c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) "
    "AS below FROM g)\n"
    "SELECT CAST(sum(pos) AS BIGINT) AS n_positive, CAST(sum(neg) AS BIGINT) AS n_negative, "
    "CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM c"
)
def _one_hot(c: str, alias: str) -> str:
    """A one-hot list of ``k - 1`` slots for column ``c`` from dictionary ``d`` joined as ``alias``."""
    k = f"(SELECT count(*) FROM d WHERE \"column\" = '{c}')"
    return f"list_transform(range(0, {k} - 1), lambda i: CASE WHEN {alias}.idx = i THEN 1.0 ELSE 0.0 END)"


def _joined(table: str, cols: list[str]) -> str:
    return " ".join(
        f"LEFT JOIN (SELECT value, idx FROM d WHERE \"column\" = '{c}') j{i} ON t.{_q(c)} = j{i}.value"
        for i, c in enumerate(cols)
    )


ONE_HOT_SQL = RECIPE_CTE + (
    f", d AS ({_dictionary('cleaned', ['Contract', 'PaymentMethod'])})\n"
    f"SELECT t.Contract, t.PaymentMethod, {_one_hot('Contract', 'j0')} AS Contract_vec, "
    f"{_one_hot('PaymentMethod', 'j1')} AS PaymentMethod_vec FROM cleaned t "
    + _joined("cleaned", ["Contract", "PaymentMethod"])
)
ENCODE_ONEHOT_SQL = RECIPE_CTE + (
    f", d AS ({_dictionary('cleaned', TEXT)})\n"
    f"SELECT t.*, flatten([{', '.join(_one_hot(c, f'j{i}') for i, c in enumerate(FEATURE_TEXT))}, "
    f"[{', '.join(f'CAST(t.{_q(c)} AS DOUBLE)' for c in NUMERIC)}]]) AS features, "
    f"j{len(FEATURE_TEXT)}.idx AS LabelInd FROM cleaned t " + _joined("cleaned", [*FEATURE_TEXT, LABEL])
)
_ORDINAL_TEXT = [IDENTIFIER, *FEATURE_TEXT]
ENCODE_ORDINAL_SQL = RECIPE_CTE + (
    f", d AS ({_dictionary('baseline', [*_ORDINAL_TEXT, LABEL])})\n"
    f"SELECT t.*, [{', '.join(f'j{i}.idx' for i in range(len(_ORDINAL_TEXT)))}, "
    f"{', '.join(f'CAST(t.{_q(c)} AS DOUBLE)' for c in NUMERIC)}] AS features, "
    f"j{len(_ORDINAL_TEXT)}.idx AS LabelInd FROM baseline t " + _joined("baseline", [*_ORDINAL_TEXT, LABEL])
)
_POSITION = "CASE \"column\" " + " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(CLEAN_COLUMNS)) + " END"
FEATURE_SLOT_MAP_SQL = RECIPE_CTE + (
    f", d AS ({_dictionary('cleaned', FEATURE_TEXT)}),\n"
    "k AS (SELECT \"column\", count(*) AS k FROM d GROUP BY 1),\n"
    "hot AS (SELECT d.\"column\", d.value, d.idx FROM d JOIN k USING (\"column\") WHERE d.idx < k.k - 1),\n"
    "slots AS (SELECT \"column\", value, 'one_hot' AS kind, " + _POSITION + " AS pos, idx FROM hot\n"
    + "".join(f"UNION ALL SELECT '{c}', NULL, 'numeric', {100 + i}, 0 " for i, c in enumerate(NUMERIC))
    + ")\nSELECT CAST(row_number() OVER (ORDER BY pos, idx) - 1 AS INTEGER) AS slot, \"column\", value, kind "
    "FROM slots"
)
EXTRACT_FILE_INVENTORY_SQL = (
    "WITH facts AS (SELECT file_id, "
    f"bool_or(line_no = 0 AND line = '{HEADER}') AS header_ok, "
    "count(*) FILTER (WHERE line_no > 0 AND line <> '') AS n_data_lines, "
    "count(*) FILTER (WHERE line_no > 0 AND line <> '' AND fc < 21) AS n_short, "
    "count(*) FILTER (WHERE line_no > 0 AND line <> '' AND fc > 21) AS n_long FROM ("
    "SELECT file_id, line_no, line, length(regexp_replace(line, '\"[^\"]*\"', '', 'g')) "
    "- length(replace(regexp_replace(line, '\"[^\"]*\"', '', 'g'), ',', '')) + 1 AS fc FROM export_lines) "
    "GROUP BY file_id)\n"
    "SELECT f.file_id, f.file_name, f.source_system, f.received_at, coalesce(x.header_ok, false) AS header_ok, "
    "coalesce(x.n_data_lines, 0) AS n_data_lines, coalesce(x.n_short, 0) AS n_short, coalesce(x.n_long, 0) AS n_long, "
    "row_number() OVER (PARTITION BY f.file_name ORDER BY f.received_at, f.file_id) > 1 AS is_redelivery "
    "FROM export_files f LEFT JOIN facts x ON f.file_id = x.file_id"
)


# Lower case with every run of white space one space and none at the ends.
_SPACE = r"[\t-\r \x{85}\p{Z}]+"


def _one_spelling(c: str) -> str:
    folded = f"trim(regexp_replace(lower({_q(c)}), '{_SPACE}', ' ', 'g'))"
    counts = f"SELECT {_q(c)} AS v, {folded} AS f, count(*) AS n FROM subscriber_rows WHERE {_q(c)} IS NOT NULL GROUP BY 1, 2"
    chosen = f"SELECT v, first_value(v) OVER (PARTITION BY f ORDER BY n DESC, v) AS s FROM ({counts})"
    return f"coalesce((SELECT s FROM ({chosen}) WHERE v = r.{_q(c)}), r.{_q(c)}) AS {_q(c)}"


STANDARDISE_CATEGORIES_SQL = "SELECT " + ",\n  ".join(
    _one_spelling(c) if c in TEXT else f"r.{_q(c)}" for c in COLUMNS) + "\nFROM subscriber_rows r"

# A value that all rows of an identifier agree on, where they have one.
FILL_FROM_SAME_ACCOUNT_SQL = "SELECT " + ",\n  ".join(
    _q(c) if c == IDENTIFIER else
    f"coalesce({_q(c)}, CASE WHEN {_q(IDENTIFIER)} IS NOT NULL AND min({_q(c)}) OVER account = max({_q(c)}) OVER account "
    f"THEN min({_q(c)}) OVER account END) AS {_q(c)}" for c in COLUMNS
) + f"\nFROM subscriber_rows WINDOW account AS (PARTITION BY {_q(IDENTIFIER)})"

DUPLICATE_ACCOUNTS_SQL = (
    f"SELECT {', '.join(_q(c) for c in CLEAN_COLUMNS)}, list_sort(list(DISTINCT {_q(IDENTIFIER)}) "
    f"FILTER ({_q(IDENTIFIER)} IS NOT NULL)) AS customer_ids, count(*) AS n_rows\n"
    f"FROM subscriber_rows WHERE {_q(LABEL)} IS NOT NULL GROUP BY {', '.join(_q(c) for c in CLEAN_COLUMNS)}\n"
    f"HAVING count(DISTINCT {_q(IDENTIFIER)}) > 1"
)

# Fields of a line: what follows each comma outside quotes, quoted or not.
_FIELDS = """regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1)"""


def _field(k: int) -> str:
    """The text of field k; its quotes are removed and an empty one is NULL."""
    raw = f"fields[{k}]"
    return (f"nullif(CASE WHEN starts_with({raw}, '\"') THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') "
            f"ELSE {raw} END, '')")


# Records of the first delivery of each file name, whole lines only.
_RECORDS = (
    "first AS (SELECT file_id, exported_at FROM export_files QUALIFY "
    "row_number() OVER (PARTITION BY file_name ORDER BY received_at, file_id) = 1),\n"
    f"records AS (SELECT file_id, line_no, exported_at, {', '.join(f'{_field(k)} AS {_q(c)}' for k, c in enumerate(COLUMNS, 1))} "
    f"FROM (SELECT *, {_FIELDS} AS fields FROM export_lines JOIN first USING (file_id) WHERE line_no > 0 AND line <> '') "
    f"WHERE len(fields) = {len(COLUMNS)})"
)
_NOBODY = f"({_q(IDENTIFIER)} IS NULL OR {_q(IDENTIFIER)} = '0000-UNASG')"

CURRENT_SUBSCRIBERS_SQL = (
    f"WITH {_RECORDS}\nSELECT * FROM records QUALIFY {_NOBODY} OR row_number() OVER "
    f"(PARTITION BY {_q(IDENTIFIER)} ORDER BY exported_at DESC, file_id DESC, line_no DESC) = 1"
)


def oracle_queries() -> dict[str, str]:
    """Job name to reference SQL."""
    return {
        "null_profile_raw": NULL_PROFILE_RAW_SQL,
        "null_profile_cleaned": NULL_PROFILE_CLEANED_SQL,
        "null_profile_baseline": NULL_PROFILE_BASELINE_SQL,
        "select_columns": SELECT_COLUMNS_SQL,
        "drop_columns": DROP_COLUMNS_SQL,
        "drop_unlabeled": DROP_UNLABELED_SQL,
        "drop_empty_rows": DROP_EMPTY_ROWS_SQL,
        "drop_incomplete_rows": DROP_INCOMPLETE_ROWS_SQL,
        "cast_numeric": CAST_NUMERIC_SQL,
        "filter_below": FILTER_BELOW_SQL,
        "fill_constant": FILL_CONSTANT_SQL,
        "impute_max": IMPUTE_MAX_SQL,
        "impute_mean": IMPUTE_MEAN_SQL,
        "impute_mode": IMPUTE_MODE_SQL,
        "impute_fill_values": IMPUTE_FILL_VALUES_SQL,
        "fill_impact": FILL_IMPACT_SQL,
        "deduplicate": DEDUPLICATE_SQL,
        "column_max": COLUMN_MAX_SQL,
        "column_mean": COLUMN_MEAN_SQL,
        "value_counts": VALUE_COUNTS_SQL,
        "value_counts_sorted": VALUE_COUNTS_SORTED_SQL,
        "most_frequent": MOST_FREQUENT_SQL,
        "category_profile_raw": CATEGORY_PROFILE_RAW_SQL,
        "category_profile": CATEGORY_PROFILE_SQL,
        "unparsable_numeric_values": UNPARSABLE_NUMERIC_VALUES_SQL,
        "clean_table": CLEAN_TABLE_SQL,
        "baseline_table": BASELINE_TABLE_SQL,
        "contract_counts_cleaned": CONTRACT_COUNTS_CLEANED_SQL,
        "cleaning_stage_counts": CLEANING_STAGE_COUNTS_SQL,
        "senior_counts_around_filter": SENIOR_COUNTS_AROUND_FILTER_SQL,
        "label_rate_by_category": LABEL_RATE_BY_CATEGORY_SQL,
        "index_categories": INDEX_CATEGORIES_SQL,
        "index_identifier": INDEX_IDENTIFIER_SQL,
        "with_label_index": WITH_LABEL_INDEX_SQL,
        "assemble": ASSEMBLE_SQL,
        "corr_numeric": CORR_NUMERIC_SQL,
        "corr_numeric_pairs": CORR_NUMERIC_PAIRS_SQL,
        "corr_categorical": CORR_CATEGORICAL_SQL,
        "corr_categorical_pairs": CORR_CATEGORICAL_PAIRS_SQL,
        "auc_prediction": AUC_PREDICTION_SQL,
        "auc_probability": AUC_PROBABILITY_SQL,
        "extract_file_inventory": EXTRACT_FILE_INVENTORY_SQL,
        "one_hot": ONE_HOT_SQL,
        "encode_onehot": ENCODE_ONEHOT_SQL,
        "encode_ordinal": ENCODE_ORDINAL_SQL,
        "feature_slot_map": FEATURE_SLOT_MAP_SQL,
        "standardise_categories": STANDARDISE_CATEGORIES_SQL,
        "fill_from_same_account": FILL_FROM_SAME_ACCOUNT_SQL,
        "duplicate_accounts": DUPLICATE_ACCOUNTS_SQL,
        "current_subscribers": CURRENT_SUBSCRIBERS_SQL,
    }
