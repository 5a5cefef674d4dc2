"""DuckDB SQL fragments shared by the reference queries."""

IN_TRAINING_WINDOW = "shard_day BETWEEN DATE '2024-03-03' AND DATE '2024-05-01'"
IN_PREDICTION_WINDOW = "shard_day BETWEEN DATE '2024-05-02' AND DATE '2024-06-30'"

HOSTS = "[hit.page.hostname FOR hit IN hits]"
ON_SITE = f"list_contains({HOSTS}, 'news.example.com')"
IDENTIFIED_VISIT = "totals.visits = 1 AND client_id IS NOT NULL"
ELIGIBLE_SESSIONS = (
    f"(SELECT * FROM web_sessions WHERE {IDENTIFIED_VISIT} AND {ON_SITE})"
)

COUNTS = ("bounces", "events", "page_views", "sessions")
INPUTS = (*COUNTS, "is_desktop", "is_mobile", "is_tablet", "session_duration")
FEATURES = (
    "bounces",
    "events",
    "page_views",
    "session_duration",
    "sessions",
    *INPUTS[4:7],
)

LATEST_RUN_ORDER = "day_as_str DESC, tstamp DESC, unique_hash"
LATEST_VALID_RUN = f"(SELECT * FROM model_registry WHERE is_model_valid ORDER BY {LATEST_RUN_ORDER} LIMIT 1)"
CURRENT_MODEL = f"(SELECT * FROM saved_models WHERE unique_hash = (SELECT unique_hash FROM {LATEST_VALID_RUN}))"

LATEST_CAPTURE_WINDOW_SPEC = (
    "PARTITION BY client_id ORDER BY day_of_data_capture DESC, website_url"
)
IS_VALID_CLIENT_ID = "regexp_full_match(client_id, '[A-Za-z0-9.]+')"

DEVICE = """CASE WHEN is_desktop = 1 THEN 'desktop' WHEN is_mobile = 1 THEN 'mobile'
                 WHEN is_tablet = 1 THEN 'tablet' ELSE 'other' END"""

TOTALS = """count(*) AS sessions,
    count(totals.bounces) AS bounces,
    (coalesce(sum(totals.hits), 0) - coalesce(sum(totals.page_views), 0))::BIGINT AS events,
    coalesce(sum(totals.time_on_site), 0)::BIGINT AS session_duration,
    coalesce(sum(totals.page_views), 0)::BIGINT AS page_views"""

LATEST_DEVICE = """first(device.device_category ORDER BY shard_day DESC, device.device_category DESC)
    FILTER (device.device_category IS NOT NULL)"""

CROSS_ENTROPY = """avg(-churned * ln(least(greatest(prediction, 1e-7), 1 - 1e-7))
    - (1 - churned) * ln(1 - least(greatest(prediction, 1e-7), 1 - 1e-7)))"""
ACCURACY = "avg(((prediction > 0.5) = (churned = 1))::DOUBLE)"


def render_for_each(
    template: str, names: tuple[str, ...], separator: str = ", "
) -> str:
    """Render ``template`` per name and join the results. ``{name}`` is the name and ``{at}`` its 1-based index."""
    return separator.join(
        template.format(name=name, at=index) for index, name in enumerate(names, 1)
    )


def parse_date(date_expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({date_expr}, '[0-9]{{8}}') AND {date_expr} >= '0001'
                    THEN try_strptime({date_expr}, '%Y%m%d')::DATE END"""


def risk(score_expr: str) -> str:
    return f"""CASE WHEN {score_expr} < 0.4 THEN 'loyal'
                    WHEN {score_expr} > 0.4 AND {score_expr} <= 0.6 THEN 'neutral'
                    WHEN {score_expr} > 0.6 AND {score_expr} <= 0.9 THEN 'churning'
                    WHEN {score_expr} > 0.9 AND {score_expr} <= 1 THEN 'lost' ELSE 'unrated' END"""


RISK_COUNTS = render_for_each(
    f"(count(*) FILTER ({risk('prediction')} = '{{name}}'))::DOUBLE AS {{name}}",
    ("loyal", "neutral", "churning", "lost"),
)
FLAGS = render_for_each(
    f"({LATEST_DEVICE} IS NOT DISTINCT FROM '{{name}}')::BIGINT AS is_{{name}}",
    ("mobile", "desktop", "tablet"),
)


def returning(sessions: str, *group_columns: str) -> str:
    """Build a subquery of clients with at least two sessions, including their totals, device flags and visit dates."""
    group_key = ", ".join([*group_columns, "client_id"])
    parsed_date = parse_date("session_date")
    return f"""(
        SELECT {group_key}, {TOTALS}, {FLAGS}, max(shard_day) AS last_visit_day, max({parsed_date}) AS newest_date,
               coalesce(list(DISTINCT session_date ORDER BY session_date DESC) FILTER ({parsed_date} IS NOT NULL), [])
                   AS session_dates
        FROM {sessions} GROUP BY {group_key} HAVING count(*) >= 2)"""


PREDICTION_CLIENTS = returning(f"{ELIGIBLE_SESSIONS} WHERE {IN_PREDICTION_WINDOW}")
TRAINING_CLIENTS = f"""(
    SELECT *, coalesce(DATE '2024-05-01' - newest_date, 0) AS days_since_last_session
    FROM {returning(f"{ELIGIBLE_SESSIONS} WHERE {IN_TRAINING_WINDOW}")})"""


def usable(features: str) -> str:
    coalesced_columns = render_for_each("coalesce({name}, 0)::DOUBLE AS {name}", INPUTS)
    return f"(FROM (SELECT * REPLACE ({coalesced_columns}) FROM {features}) WHERE {render_for_each('{name} >= 0', INPUTS, ' AND ')})"


def box_cox(count_expr: str, lambda_expr: str) -> str:
    return f"CASE WHEN {lambda_expr} = 0 THEN ln({count_expr} + 1) ELSE (pow({count_expr} + 1, {lambda_expr}) - 1) / {lambda_expr} END"


def fit_boxcox_params(relation: str) -> str:
    """Build a subquery that grid-searches the maximum-likelihood Box-Cox lambda for each count feature.

    Each feature's fill value is the mean of its non-zero counts after transformation.
    """
    return f"""(
        WITH seen AS (
            SELECT feature, value, count(*) AS n
            FROM (UNPIVOT (SELECT {render_for_each("{name}", COUNTS)} FROM {relation}) ON COLUMNS(*) INTO NAME feature VALUE value)
            GROUP BY ALL),
        tried AS (SELECT *, step / 100 AS power, {box_cox("value", "power")} AS y FROM seen, range(-500, 501) t(step)),
        centred AS (
            SELECT *, y - sum(n * y) OVER trial / sum(n) OVER trial AS off FROM tried
            WINDOW trial AS (PARTITION BY feature, power)),
        judged AS (
            SELECT feature, power AS boxcox_lambda,
                   coalesce(sum(n * y) FILTER (value > 0) / sum(n) FILTER (value > 0), 0) AS fill_value,
                   coalesce(sum(n) FILTER (value = 0), 0)::BIGINT AS imputed_rows,
                   CASE WHEN count(*) = 1 THEN -abs(power - 1)
                        ELSE (power - 1) * sum(n * ln(value + 1))
                             - sum(n) / 2 * ln(nullif(sum(n * off * off), 0) / sum(n)) END AS likelihood
            FROM centred GROUP BY feature, power)
        SELECT * EXCLUDE (likelihood) FROM judged
        QUALIFY row_number() OVER (PARTITION BY feature ORDER BY likelihood DESC, boxcox_lambda) = 1)"""


def boxcox_param_arrays(relation: str) -> str:
    return f"""(SELECT list(boxcox_lambda ORDER BY feature) AS lambdas, list(fill_value ORDER BY feature) AS fills
                FROM {fit_boxcox_params(relation)})"""


def replace_counts(expr_template: str, relation: str) -> str:
    return f"(SELECT * REPLACE ({render_for_each(expr_template + ' AS {name}', COUNTS)}) FROM {relation})"


def impute_zeros(relation_with_scaler: str) -> str:
    boxcox_expr = box_cox("{name}", "lambdas[{at}]")
    return replace_counts(
        f"CASE WHEN {{name}} = 0 THEN fills[{{at}}] ELSE {boxcox_expr} END",
        relation_with_scaler,
    )


def l2_normalize(relation_with_scaler: str) -> str:
    sum_of_squares = render_for_each("{name} * {name}", COUNTS, " + ")
    relation_with_norm = f"(SELECT *, sqrt({sum_of_squares}) AS norm FROM {impute_zeros(relation_with_scaler)})"
    return replace_counts(
        "CASE WHEN norm = 0 THEN 0 ELSE {name} / norm END", relation_with_norm
    )


def scaler(relation: str) -> str:
    """Build a single-row subquery with the four parameter arrays of a scaler fitted on ``relation``."""
    return f"""(
        SELECT any_value(lambdas) AS lambdas, any_value(fills) AS fills, [{render_for_each("avg({name})", COUNTS)}] AS means,
               [{render_for_each("coalesce(stddev_samp({name}), 0)", COUNTS)}] AS deviations
        FROM {l2_normalize(f"{relation}, {boxcox_param_arrays(relation)}")})"""


def scaled(relation_with_scaler: str) -> str:
    z_score_template = "CASE WHEN deviations[{at}] = 0 THEN 0 ELSE ({name} - means[{at}]) / deviations[{at}] END"
    return f"""(SELECT * REPLACE (ln(1 + session_duration) AS session_duration)
                FROM {replace_counts(z_score_template, l2_normalize(relation_with_scaler))})"""


def scored(relation_with_model: str) -> str:
    log_odds = "intercept + " + render_for_each("weights[{at}] * {name}", INPUTS, " + ")
    return f"(SELECT *, 1 / (1 + exp(-({log_odds}))) AS prediction FROM {scaled(relation_with_model)})"


def scored_now(features: str) -> str:
    """Build a subquery that scores the valid rows of ``features`` with the latest valid model."""
    return scored(f"{usable(features)}, {CURRENT_MODEL}")
