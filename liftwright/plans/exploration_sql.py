"""DuckDB reference queries for the distribution summaries, histograms and density curves."""

from liftwright.plans.exploration import LINE_MEASURES
from liftwright.plans.purchases_sql import FINITE_LINES

_LINES_PER_CLIENT = "(SELECT count(*)::DOUBLE AS v FROM purchases WHERE client_id IS NOT NULL GROUP BY client_id)"

_MIN_BASKET = f"""(
    SELECT round(min(total), 9) AS v
    FROM (SELECT client_id, avg(purchase_sum) AS total FROM {FINITE_LINES}
          WHERE client_id IS NOT NULL AND transaction_id IS NOT NULL GROUP BY client_id, transaction_id)
    WHERE total IS NOT NULL
    GROUP BY client_id
)"""

_MEASURE_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS series, {name} AS v FROM purchases WHERE isfinite({name})"
    for name in LINE_MEASURES
)


def _raw_and_log_series_sql(values: str, raw: str = "raw", logged: str = "log") -> str:
    return f"""
    SELECT '{raw}' AS series, v FROM {values}
    UNION ALL
    SELECT '{logged}' AS series, CASE WHEN v > 0 THEN ln(v) ELSE 0 END AS v FROM {values} WHERE v >= 0
    """


def _summary_ctes(values: str) -> str:
    return f"""
    WITH observed AS ({values}),
    figures AS (
        SELECT series, count(*) AS n, min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
               max(v) AS max_value, stddev_samp(v) AS std
        FROM observed
        GROUP BY series
    ), summary AS (
        SELECT *, std * pow(n, -0.2e0) AS bandwidth,
               least(50, CASE WHEN min_value = max_value THEN 1
                              WHEN q1 = q3 THEN floor(sqrt(n))
                              ELSE ceil((max_value - min_value) / (2 * (q3 - q1) / pow(n, 1 / 3))) END)::INT AS bins
        FROM figures
    )"""


def _histogram_sql(values: str) -> str:
    return f"""
    {_summary_ctes(values)},
    counted AS (
        SELECT series,
               CASE WHEN v = max_value THEN bins - 1
                    ELSE floor((v - min_value) * bins / (max_value - min_value)) END::INT AS bin,
               count(*) AS found
        FROM observed JOIN summary USING (series)
        GROUP BY ALL
    ), all_bins AS (
        SELECT *, (max_value - min_value) / bins AS width, unnest(range(bins))::INT AS bin FROM summary
    )
    SELECT series, bin, min_value + bin * width AS lower_edge, width, coalesce(found, 0) AS n_values,
           CASE WHEN width > 0 THEN n_values / (n * width) END AS density
    FROM all_bins LEFT JOIN counted USING (series, bin)
    """


def _density_sql(values: str) -> str:
    return f"""
    {_summary_ctes(values)},
    grid AS (
        SELECT *, min_value - 3 * bandwidth + point * (max_value - min_value + 6 * bandwidth) / 99 AS x
        FROM (SELECT *, unnest(range(100))::INT AS point FROM summary WHERE min_value < max_value)
    ), curve AS (
        SELECT series, point, x, bandwidth,
               sum(copies * exp(-0.5 * pow((x - v) / bandwidth, 2))) / (n * bandwidth * sqrt(2 * pi())) AS height
        FROM grid JOIN (SELECT series, v, count(*) AS copies FROM observed GROUP BY ALL) USING (series)
        GROUP BY series, point, x, bandwidth, n
    )
    SELECT series, point, x, bandwidth, CASE WHEN height < 1e-15 THEN 0 ELSE height END AS density FROM curve
    """


_ALL_SERIES = " UNION ALL ".join(
    [
        _raw_and_log_series_sql(
            _LINES_PER_CLIENT, "lines_per_client", "log_lines_per_client"
        ),
        _raw_and_log_series_sql(_MIN_BASKET, "min_basket", "log_min_basket"),
        _MEASURE_VALUES,
    ]
)

EXPLORATION_REPORT = f"{_summary_ctes(_ALL_SERIES)} SELECT * FROM summary"
ACTIVITY_HISTOGRAM = _histogram_sql(_raw_and_log_series_sql(_LINES_PER_CLIENT))
ACTIVITY_DENSITY = _density_sql(_raw_and_log_series_sql(_LINES_PER_CLIENT))
MIN_BASKET_HISTOGRAM = _histogram_sql(_raw_and_log_series_sql(_MIN_BASKET))
MIN_BASKET_DENSITY = _density_sql(_raw_and_log_series_sql(_MIN_BASKET))
MEASURE_HISTOGRAMS = _histogram_sql(_MEASURE_VALUES)
MEASURE_DENSITIES = _density_sql(_MEASURE_VALUES)

EXPRESS_POINTS_FREQUENCY = """
SELECT express_points_received, count(*) AS n_lines,
       row_number() OVER (ORDER BY count(*) DESC, express_points_received) AS rank
FROM purchases
WHERE isfinite(express_points_received) AND express_points_received > 0
GROUP BY express_points_received
"""
