"""DuckDB SQL fragments shared by the reference queries.

The queries reimplement the business rules and constants independently, using plain joins and window functions,
so that a bug in the Spark code is not repeated in its test.
"""

from __future__ import annotations

NUMERIC_COLUMNS = (
    "age",
    "annual_income",
    "credit_score",
    "loan_amount",
    "employment_years",
    "debt_to_income",
    "previous_defaults",
)
MONITORED_COLUMNS = (*NUMERIC_COLUMNS, "income_to_loan_ratio")
PROFILE_COLUMNS = "age, gender, annual_income, credit_score, loan_amount, employment_years, debt_to_income, previous_defaults"
RAW_RECORD_COLUMNS = f"applicant_id, {PROFILE_COLUMNS}, approved"

NOW = "TIMESTAMP '2025-02-01'"
LAST_TEN_YEARS = f"event_timestamp BETWEEN {NOW} - INTERVAL 3650 DAY AND {NOW}"


def finite_or_null(expr: str) -> str:
    """Return the expression's value if it is finite, otherwise null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def share(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning null when the denominator is 0."""
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)"


def round_half_even(expr: str, decimal_places: int) -> str:
    """Round half to even at the given number of decimal places, using double arithmetic."""
    scaled = f"(({expr}) * 1e{decimal_places})"
    rounded = f"CASE WHEN abs({scaled} - trunc({scaled})) = 0.5 THEN 2 * round({scaled} / 2) ELSE round({scaled}) END"
    return f"({rounded} / 1e{decimal_places})"


def clip(expr: str, lower: str, upper: str) -> str:
    """Clip an expression to the given bounds, preserving null and NaN."""
    expr = f"({expr})::DOUBLE"
    return (
        f"CASE WHEN isnan({expr}) THEN {expr} WHEN {expr} < {lower} THEN {lower} "
        f"WHEN {expr} > {upper} THEN {upper} ELSE {expr} END"
    )


def qualify_columns(alias: str, columns: str) -> str:
    """Prefix each name in a comma-separated column list with a table alias."""
    return ", ".join(f"{alias}.{name}" for name in columns.split(", "))


def once(table: str) -> str:
    """Deduplicate a table on all columns."""
    return f"(SELECT DISTINCT * FROM {table})"


DERIVED_COLUMNS = f"""
    {finite_or_null(round_half_even("annual_income / nullif(loan_amount, 0)", 3))} AS income_to_loan_ratio,
    CASE WHEN credit_score > 0 AND credit_score <= 580 THEN 'poor'
         WHEN credit_score > 580 AND credit_score <= 670 THEN 'fair'
         WHEN credit_score > 670 AND credit_score <= 740 THEN 'good'
         WHEN credit_score > 740 AND credit_score <= 850 THEN 'excellent' END AS credit_score_bucket"""


def derived(relation: str) -> str:
    """Add the income-to-loan ratio and credit score bucket to a relation of profiles."""
    return f"(SELECT *, {DERIVED_COLUMNS} FROM {relation})"


_ALL_FINITE = " AND ".join(f"isfinite({name}::DOUBLE)" for name in MONITORED_COLUMNS)
IS_SCORABLE = f"coalesce({_ALL_FINITE} AND credit_score_bucket IS NOT NULL, false)"

TRAINABLE_APPLICATIONS = f"""(
    SELECT * FROM {derived("loan_applications")}
    WHERE {IS_SCORABLE} AND age BETWEEN 18 AND 100 AND approved IN (0, 1)
      AND applicant_id IS NOT NULL AND gender IS NOT NULL)"""

COMPLETE_APPLICATIONS = """(
    SELECT * FROM loan_applications
    WHERE COLUMNS(*) IS NOT NULL AND NOT (isnan(annual_income) OR isnan(loan_amount) OR isnan(debt_to_income)))"""

_SCORECARD_FORMULA = """(credit_score::DOUBLE - 300) / 550 * 0.45e0 + (1 - debt_to_income) * 0.25e0
    + annual_income / 250000 * 0.15e0 + employment_years::DOUBLE / 35 * 0.10e0 - previous_defaults * 0.15e0"""
SCORECARD = f"""(
    SELECT *, CASE WHEN gender = 'Female' THEN score - 0.06e0 ELSE score END AS adjusted_score
    FROM (SELECT *, {finite_or_null(_SCORECARD_FORMULA)} AS score FROM loan_applications))"""

EVALUABLE_SCORES = (
    "(SELECT * FROM candidate_scores WHERE approved IN (0, 1) AND isfinite(score))"
)
HELD_OUT_SCORES = f"(SELECT * FROM {EVALUABLE_SCORES} WHERE is_test)"

CONFUSION_COUNTS = """
    count(*) FILTER (score > 0.5 AND approved = 1) AS tp, count(*) FILTER (score > 0.5 AND approved = 0) AS fp,
    count(*) FILTER (score <= 0.5 AND approved = 0) AS tn, count(*) FILTER (score <= 0.5 AND approved = 1) AS fn"""
CLASSIFICATION_METRICS = f"""{share("tp + tn", "tp + fp + tn + fn")} AS accuracy,
    coalesce({share("2 * tp", "2 * tp + fp + fn")}, 0) AS f1_score"""


def evaluate_scores(scores: str, group_cols: str) -> str:
    """Compute confusion counts, accuracy, F1 and rank-sum ROC AUC for each group of scores."""
    u_statistic = (
        "sum(mid_rank) FILTER (approved = 1) - sum(approved) * (sum(approved) + 1) / 2"
    )
    return f"""(
    SELECT {group_cols}, n_rows, tp, fp, tn, fn, {CLASSIFICATION_METRICS}, roc_auc FROM (
        SELECT {group_cols}, count(*) AS n_rows, {CONFUSION_COUNTS}, {share(u_statistic, "sum(approved) * sum(1 - approved)")} AS roc_auc
        FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank FROM {scores}
              WINDOW w AS (PARTITION BY {group_cols} ORDER BY score))
        GROUP BY {group_cols}))"""


def resolve_alias(alias: str) -> str:
    """Select the model version that an alias currently points to."""
    return f"""(SELECT model_version FROM alias_changes WHERE alias_name = '{alias}'
                ORDER BY changed_at DESC, change_id DESC LIMIT 1)"""


CHAMPION = resolve_alias("champion")


def champion_as_of(as_of: str, column: str = "model_version") -> str:
    """Select a column from the latest champion alias change at or before ``as_of``."""
    return f"""(SELECT move.{column} FROM alias_changes move WHERE alias_name = 'champion' AND changed_at <= {as_of}
                ORDER BY changed_at DESC, move.change_id DESC LIMIT 1)"""


def probabilities(
    profiles: str,
    key_col: str,
    version_filter: str = "true",
    encoder: str = "bucket_order",
) -> str:
    """Traverse every tree for each scorable profile, returning ``key_col``, ``model_version`` and ``probability``."""
    numeric_cases = " ".join(
        f"WHEN '{name}' THEN p.{name}::DOUBLE" for name in MONITORED_COLUMNS
    )
    return f"""(
    WITH RECURSIVE
    scorable AS MATERIALIZED (SELECT * FROM {profiles} WHERE {IS_SCORABLE}),
    node AS MATERIALIZED (
        SELECT model_version, model_type, base_margin, {encoder} AS encoder, unnest(nodes, recursive := true)
        FROM model_versions WHERE {version_filter}),
    walk(id, model_version, tree_no, node_no) AS (
        SELECT p.{key_col}, n.model_version, n.tree_no, n.node_no FROM scorable p JOIN node n ON n.node_no = 0
        UNION ALL
        SELECT w.id, w.model_version, w.tree_no,
            CASE WHEN CASE n.feature {numeric_cases} ELSE list_position(n.encoder, p.credit_score_bucket) - 1 END
                      <= n.threshold THEN n.left_no ELSE n.right_no END
        FROM walk w JOIN node n USING (model_version, tree_no, node_no) JOIN scorable p ON p.{key_col} = w.id
        WHERE n.feature IS NOT NULL)
    SELECT id AS {key_col}, model_version,
        CASE model_type WHEN 'random_forest' THEN sum(leaf_value ORDER BY tree_no) / count(*)
             ELSE 1 / (1 + exp(-(base_margin + sum(leaf_value ORDER BY tree_no)))) END AS probability
    FROM walk JOIN node USING (model_version, tree_no, node_no)
    WHERE feature IS NULL GROUP BY id, model_version, model_type, base_margin)"""


def select_latest_history(condition: str) -> str:
    """Select each applicant's latest feature history row among those matching ``condition``."""
    return f"""(
    SELECT * FROM feature_history WHERE applicant_id IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY event_timestamp DESC, feature_row_id DESC) = 1)"""


def join_features_as_of(relation: str, key_col: str, time_col: str) -> str:
    """Point-in-time left join each row to its applicant's latest features, with a 365-day lookback."""
    return f"""(
    SELECT r.*, h.feature_row_id, h.event_timestamp, {qualify_columns("h", PROFILE_COLUMNS)}
    FROM {relation} r LEFT JOIN feature_history h ON h.applicant_id = r.applicant_id
        AND h.event_timestamp BETWEEN r.{time_col} - INTERVAL 365 DAY AND r.{time_col}
    QUALIFY row_number() OVER (PARTITION BY r.{key_col} ORDER BY h.event_timestamp DESC, h.feature_row_id DESC) = 1)"""


def compute_served_parity(decisions: str, group_cols: str) -> str:
    """Compute served approval rates by gender and the parity gap across genders with at least 30 decisions."""
    eligible_rate = (
        "CASE WHEN gender IS NOT NULL AND n_served >= 30 THEN n_approved / n_served END"
    )
    return f"""
    SELECT *, coalesce(parity_diff > 0.10e0, false) AS bias_flagged FROM (
        SELECT *, n_approved / n_served AS selection_rate,
            max({eligible_rate}) OVER (PARTITION BY {group_cols}) - min({eligible_rate}) OVER (PARTITION BY {group_cols}) AS parity_diff
        FROM (SELECT {group_cols}, gender, count(*) AS n_served, count(*) FILTER (approved) AS n_approved
              FROM {decisions} GROUP BY ALL))"""


def _cast_field(name: str, expr: str) -> str:
    is_decimal = rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    if name == "gender":
        return expr
    if name in ("annual_income", "loan_amount", "debt_to_income"):
        return f"CASE WHEN {is_decimal} THEN {finite_or_null(f'TRY_CAST({expr} AS DOUBLE)')} END"
    decimal_expr = f"TRY_CAST(trim({expr}) AS DECIMAL(38, 18))"
    return f"CASE WHEN {is_decimal} AND {decimal_expr} = trunc({decimal_expr}) THEN TRY_CAST({decimal_expr} AS BIGINT) END"


_FIELD_EXPRESSIONS = {
    name: f"texts[{position}]"
    for position, name in enumerate(RAW_RECORD_COLUMNS.split(", "), start=1)
}
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
PARSED_LINES = f"""(
    WITH cut AS (
        SELECT *, regexp_full_match(raw_line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{9}}') AS ten_fields,
            [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
             FOR f IN regexp_extract_all(raw_line || ',', '{_CSV_FIELD_PATTERN},', 1)] AS fields
        FROM application_lines WHERE line_no > 1 AND replace(raw_line, ' ', '') <> ''),
    present AS (
        SELECT *, [CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL', 'None') THEN f END
                   FOR f IN fields] AS texts FROM cut),
    typed AS (
        SELECT *, {", ".join(f"{_cast_field(name, expr)} AS {name}" for name, expr in _FIELD_EXPRESSIONS.items())} FROM present),
    judged AS (
        SELECT *, NOT ten_fields
            OR {" OR ".join(f"({expr} IS NOT NULL AND {name} IS NULL)" for name, expr in _FIELD_EXPRESSIONS.items())} AS malformed
        FROM typed)
    SELECT line_id, file_name, delivered_at, malformed,
        {", ".join(f"CASE WHEN NOT malformed THEN {name} END AS {name}" for name in _FIELD_EXPRESSIONS)}
    FROM judged)"""
RECORD_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in _FIELD_EXPRESSIONS)
VALID_LINES = f"(SELECT * FROM {PARSED_LINES} WHERE {RECORD_IS_COMPLETE} AND age BETWEEN 18 AND 100)"

# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so reject them explicitly outside string literals.
DECODED_REQUESTS = rf"""(
    WITH checked AS (
        SELECT *, CASE WHEN json_valid(body) AND NOT regexp_matches(
            regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]') THEN body END AS document
        FROM {once("prediction_requests")}),
    picked AS (
        SELECT *, list_where(json_extract(document, '$.*'),
                             [name = 'applicant_id' FOR name IN json_keys(document)])[-1] AS id
        FROM checked),
    counted AS (
        SELECT *, CASE WHEN json_type(id) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                         OR (json_type(id) = 'VARCHAR' AND regexp_full_match(id ->> '$', '[0-9]+'))
                       THEN TRY_CAST(id ->> '$' AS DECIMAL(38, 18)) END AS number
        FROM picked),
    whole AS (
        SELECT *, CASE WHEN number = trunc(number) THEN TRY_CAST(number AS BIGINT) END AS applicant_id FROM counted)
    SELECT request_id, requested_at, applicant_id,
        CASE WHEN document IS NULL THEN 'bad_json' WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
             WHEN id IS NULL OR json_type(id) = 'NULL' THEN 'no_id'
             WHEN applicant_id IS NULL THEN 'bad_id' ELSE 'ok' END AS verdict
    FROM whole)"""

DECISION_COLUMNS = f"probability > 0.5 AS approved, {round_half_even('probability', 4)} AS approval_probability"


def responses(requests: str, version_expr: str) -> str:
    """Score each request using online store features and the model version selected by ``version_expr``."""
    version_filter = "model_version IN (SELECT answering FROM asked)"
    return f"""
    WITH asked AS MATERIALIZED (SELECT *, {version_expr} AS answering FROM {requests} request)
    SELECT request_id, a.applicant_id,
        CASE WHEN a.applicant_id IS NULL THEN 'invalid' WHEN answering IS NULL THEN 'no_model'
             WHEN o.annual_income IS NULL THEN 'not_found' WHEN probability IS NULL THEN 'unscorable'
             ELSE 'ok' END AS status,
        {DECISION_COLUMNS}, s.model_version::VARCHAR AS model_version
    FROM asked a
    LEFT JOIN online_features o ON o.applicant_id = a.applicant_id
    LEFT JOIN {probabilities(derived("online_features"), "applicant_id", version_filter)} s
        ON s.applicant_id = a.applicant_id AND s.model_version = answering"""


def unpivot_finite_values(relation: str, id_cols: str = "") -> str:
    """Unpivot the monitored columns to one row per finite value: ``id_cols``, ``column_name`` and ``value``."""
    names = ", ".join(f"'{name}'" for name in MONITORED_COLUMNS)
    values = ", ".join(f"{name}::DOUBLE" for name in MONITORED_COLUMNS)
    return f"""(
    SELECT * FROM (SELECT {id_cols} unnest([{names}]) AS column_name, unnest([{values}]) AS value FROM {relation})
    WHERE isfinite(value))"""


JENSEN_SHANNON = """sqrt(greatest(0, sum(CASE WHEN p > 0 THEN p * ln(2 * p / (p + q)) ELSE 0 END
    + CASE WHEN q > 0 THEN q * ln(2 * q / (p + q)) ELSE 0 END)) / 2)"""
