"""DuckDB SQL reference implementations of the `drift` queries that have exact results."""

from tickloom.plans.shared_sql import MODEL_FEATURES, format_columns

_FEATURE_NAMES = f"""unnest([{format_columns("'{0}'", MODEL_FEATURES)}]) AS feature"""
_FEATURE_VALUES = f"{_FEATURE_NAMES}, unnest([{format_columns('{0}::DOUBLE', MODEL_FEATURES)}]) AS value"
_SAMPLE_COUNTS = """
    count(*) FILTER (is_baseline) AS baseline_samples, count(*) FILTER (NOT is_baseline) AS current_samples"""
_HAS_MIN_SAMPLES = "(baseline_samples > 100 AND current_samples > 10)"
_SAMPLE_SIZES = "coalesce(n, 0) AS baseline_n, coalesce(m, 0) AS current_n"

_LATEST_AS_OF = "(SELECT max(computed_at) AS as_of FROM feature_history)"
_HOURLY_AS_OF = """(
    SELECT make_timestamptz(3600000000 * unnest(generate_series(
        (epoch_us(min(computed_at)) + 3599999999) // 3600000000, epoch_us(max(computed_at)) // 3600000000
    ))) AS as_of
    FROM feature_history
)"""


def _periods_sql(
    as_of_query: str = _LATEST_AS_OF,
    table: str = "feature_history",
    time_col: str = "computed_at",
) -> str:
    """Build SQL selecting the baseline and current period rows for each `as_of` timestamp."""
    return f"""(
        SELECT *, {time_col} < as_of - INTERVAL 24 HOUR AS is_baseline
        FROM {table} JOIN {as_of_query} ON {time_col} BETWEEN as_of - INTERVAL 48 HOUR AND as_of
        WHERE is_baseline OR {time_col} >= as_of - INTERVAL 1 HOUR
    )"""


def _values_sql(source: str, unpivot_exprs: str = _FEATURE_VALUES) -> str:
    return f"(SELECT * FROM (SELECT *, {unpivot_exprs} FROM {source}) WHERE value IS NOT NULL)"


def _distances_sql(values_query: str, keys: str) -> str:
    """Build SQL comparing the baseline and current distributions for each key.

    Computes sample sizes (`n`, `m`), means, the baseline standard deviation (`spread`), the KS statistic (`d`),
    the Wasserstein distance (`area`), the normalized distance (`score`) and the KS p-value (`p`).
    """
    return f"""(
        WITH samples AS {values_query}, sizes AS (
            SELECT {keys}, count(*) FILTER (is_baseline) AS n, count(*) FILTER (NOT is_baseline) AS m,
                avg(value) FILTER (is_baseline) AS baseline_mean, avg(value) FILTER (NOT is_baseline) AS current_mean,
                stddev_pop(value) FILTER (is_baseline) AS spread
            FROM samples GROUP BY ALL
        ), steps AS (
            SELECT {keys}, lead(value) OVER rising - value AS width,
                sum(count(*) FILTER (is_baseline)) OVER rising AS baseline_so_far,
                sum(count(*) FILTER (NOT is_baseline)) OVER rising AS current_so_far
            FROM samples GROUP BY {keys}, value WINDOW rising AS (PARTITION BY {keys} ORDER BY value)
        ), gaps AS (
            SELECT *, abs(baseline_so_far / nullif(n, 0) - current_so_far / nullif(m, 0)) AS gap
            FROM steps JOIN sizes USING ({keys})
        ), measured AS (
            SELECT *, area / greatest(spread, 0.001) AS score, d * sqrt(n * m / (n + m)) AS scaled
            FROM sizes JOIN (
                SELECT {keys}, max(gap) AS d, sum(gap * coalesce(width, 0)) AS area FROM gaps GROUP BY ALL
            ) USING ({keys})
        )
        SELECT *, if(scaled < 0.2, 1, 2 * list_sum(
            list_transform(range(1, 101), lambda k: pow(-1, k - 1) * exp(-2 * k * k * scaled * scaled))
        )) AS p
        FROM measured
    )"""


def _reports_sql(periods_query: str, as_of_query: str, keys: str) -> str:
    """Build SQL for the drift reports at each `as_of` timestamp, grouped by `keys`."""
    return f"""(
        WITH findings AS (
            SELECT {keys}, count(*) FILTER (if(n > 1000, score >= 0.1, scaled >= 1.3581)) AS drifted,
                max(score) AS worst, first(feature ORDER BY round(score, 4) DESC, feature) AS worst_feature
            FROM {_distances_sql(_values_sql(periods_query), f"{keys}, feature")} WHERE score IS NOT NULL GROUP BY ALL
        )
        SELECT {keys}, if({_HAS_MIN_SAMPLES}, 'ok', 'insufficient_data') AS status, baseline_samples, current_samples,
            if({_HAS_MIN_SAMPLES}, coalesce(drifted, 0)::INT, NULL) AS n_drifted, n_drifted / 5 AS drift_score,
            coalesce(drift_score >= 0.5, false) AS drift_detected, if({_HAS_MIN_SAMPLES}, worst, NULL) AS worst_score,
            worst_feature
        FROM (SELECT {keys}, {_SAMPLE_COUNTS} FROM {as_of_query} LEFT JOIN {periods_query} USING (as_of) GROUP BY ALL)
        LEFT JOIN findings USING ({keys})
    )"""


_POOLED_VALUES = _values_sql(_periods_sql())
_POOLED_DISTANCES = f"(SELECT {_FEATURE_NAMES}) LEFT JOIN {_distances_sql(_POOLED_VALUES, 'feature')} USING (feature)"

_DECILES = f"""
    deciles AS (
        SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS edges, sorted
        FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM {_POOLED_VALUES} WHERE is_baseline GROUP BY 1)
    )"""


def _bins_sql(samples_query: str) -> str:
    """Build SQL producing ten bins per row of `samples_query`, which has a `feature` and its value list, `sample`."""
    in_bin = "lambda v: (bin = 1 OR v > lower_edge) AND (bin = 10 OR v <= upper_edge)"
    return f"""(
        SELECT *, len(list_filter(sorted, {in_bin})) AS baseline_count,
            coalesce(len(list_filter(sample, {in_bin})), 0) AS current_count,
            baseline_count / len(sorted) AS baseline_share, current_count / len(sample) AS current_share
        FROM (
            SELECT *, edges[bin - 1] AS lower_edge, edges[bin] AS upper_edge
            FROM (SELECT *, unnest(range(1, 11))::INT AS bin FROM deciles LEFT JOIN ({samples_query}) USING (feature))
        )
    )"""


_CURRENT_SAMPLES = f'SELECT feature, list(value) AS "sample" FROM {_POOLED_VALUES} WHERE NOT is_baseline GROUP BY 1'
_HOURLY_SAMPLES = f"""
    SELECT date_trunc('hour', computed_at) AS hour_start, feature, list(value) AS "sample"
    FROM {_values_sql("feature_history")} WHERE computed_at >= {_LATEST_AS_OF} - INTERVAL 24 HOUR GROUP BY ALL"""
_BASELINE_SHARE = "if(baseline_share = 0, 0.0001, baseline_share)"
_CURRENT_SHARE = "if(current_share = 0, 0.0001, current_share)"
_PSI = f"sum(({_CURRENT_SHARE} - {_BASELINE_SHARE}) * ln({_CURRENT_SHARE} / {_BASELINE_SHARE}))"

FEATURE_VERDICTS_SQL = f"""
    WITH tested AS (
        SELECT *, CASE WHEN NOT {_HAS_MIN_SAMPLES} OR d IS NULL THEN 'insufficient_data'
            WHEN n > 1000 THEN 'wasserstein' ELSE 'ks' END AS method
        FROM (SELECT * FROM {_POOLED_DISTANCES})
        JOIN (SELECT {_SAMPLE_COUNTS}, {_FEATURE_NAMES} FROM {_periods_sql()}) USING (feature)
    ), verdicts AS (
        SELECT feature, method, round(CASE method WHEN 'wasserstein' THEN t.score WHEN 'ks' THEN p END, 4) AS score,
            CASE method WHEN 'wasserstein' THEN t.score >= 0.1 WHEN 'ks' THEN p <= 0.05 ELSE false END AS drifted,
            baseline_samples, current_samples
        FROM tested t
    )
    SELECT *, avg(drifted::INT) OVER () AS drift_score, avg(drifted::INT) OVER () >= 0.5 AS drift_detected
    FROM verdicts"""

SERVED_REPORT_SQL = f"""
    SELECT status, as_of AS generated_at, coalesce(drift_score, 0) AS drift_score, drift_detected,
        if(status = 'ok', worst_feature, NULL) AS worst_feature
    FROM {_reports_sql(_periods_sql(), _LATEST_AS_OF, "as_of")}"""

HOURLY_REPORTS_SQL = f"SELECT * EXCLUDE (worst_feature) FROM {_reports_sql(_periods_sql(_HOURLY_AS_OF), _HOURLY_AS_OF, 'as_of')}"

SYMBOL_REPORTS_SQL = f"""
    SELECT * EXCLUDE (worst_feature) FROM {_reports_sql(_periods_sql(), _LATEST_AS_OF, "symbol")} WHERE symbol IS NOT NULL"""

LATEST_SYMBOL_REPORTS_SQL = f"""
    SELECT symbol, coalesce(status, 'no_report') AS status, as_of AS generated_at,
        coalesce(drift_score, 0) AS drift_score, coalesce(drift_detected, false) AS drift_detected, worst_feature
    FROM listed_symbols LEFT JOIN (
        SELECT * FROM {_reports_sql(_periods_sql(_HOURLY_AS_OF), _HOURLY_AS_OF, "symbol, as_of")} WHERE status = 'ok'
        QUALIFY as_of = max(as_of) OVER (PARTITION BY symbol)
    ) USING (symbol)"""

KS_TESTS_SQL = f"""
    SELECT feature, {_SAMPLE_SIZES}, d AS statistic, round(p, 4) AS p_value, coalesce(p <= 0.05, false) AS drifted
    FROM {_POOLED_DISTANCES}"""

WASSERSTEIN_DISTANCES_SQL = f"""
    SELECT feature, {_SAMPLE_SIZES}, area AS distance, spread AS baseline_std, score, coalesce(score >= 0.1, false) AS drifted
    FROM {_POOLED_DISTANCES}"""

STABILITY_INDEXES_SQL = f"""
    WITH {_DECILES}
    SELECT feature, {_SAMPLE_SIZES}, psi, coalesce(psi > 0.2, false) AS drifted,
        psi IS NOT NULL AND row_number() OVER (ORDER BY psi DESC NULLS LAST, feature) = 1 AS worst
    FROM {_POOLED_DISTANCES}
    LEFT JOIN (SELECT feature, {_PSI} AS psi FROM {_bins_sql(_CURRENT_SAMPLES)} GROUP BY 1) USING (feature)"""

BIN_SHARES_SQL = f"""
    WITH {_DECILES}
    SELECT feature, bin, lower_edge, upper_edge, baseline_count, current_count, baseline_share, current_share
    FROM {_bins_sql(_CURRENT_SAMPLES)}"""

HOURLY_STABILITY_SQL = f"""
    WITH {_DECILES}
    SELECT hour_start, feature, sum(current_count)::BIGINT AS current_n, {_PSI} AS psi, {_PSI} > 0.2 AS alert
    FROM {_bins_sql(_HOURLY_SAMPLES)} WHERE hour_start IS NOT NULL GROUP BY ALL"""

MISSING_VALUES_SQL = f"""
    WITH cells AS (
        SELECT if(is_baseline, 'baseline', 'current') AS period, row_id, {_FEATURE_VALUES},
            list_count([{MODEL_FEATURES}]) < 5 AS incomplete
        FROM {_periods_sql()}
    )
    SELECT period, feature, count(row_id) AS total_rows, count(row_id) - count(value) AS missing,
        missing / nullif(total_rows, 0) AS missing_share, count(*) FILTER (incomplete) AS incomplete_rows,
        total_rows > if(period = 'baseline', 100, 10) AS enough_rows
    FROM (SELECT period, {_FEATURE_NAMES} FROM (SELECT unnest(['baseline', 'current']) AS period))
    LEFT JOIN cells USING (period, feature) GROUP BY period, feature"""

_SERVED_VALUES = _values_sql(
    _periods_sql(
        "(SELECT max(logged_at) AS as_of FROM prediction_log)",
        "prediction_log",
        "logged_at",
    ),
    "unnest(['probability', 'confidence', 'up']) AS measure, "
    "unnest([probability, confidence, (prediction = 'UP')::DOUBLE]) AS value",
)

PREDICTION_DISTANCES_SQL = f"""
    SELECT measure, {_SAMPLE_SIZES}, baseline_mean, current_mean, d AS ks_statistic, score,
        coalesce(score >= 0.1, false) AS drifted
    FROM (SELECT unnest(['probability', 'confidence', 'up']) AS measure)
    LEFT JOIN {_distances_sql(_SERVED_VALUES, "measure")} USING (measure)"""
