"""DuckDB SQL equivalents of the queries in `training` that involve no randomness or model training."""

from tickloom.plans.shared_sql import LABELLED, MODEL_FEATURES, WITH_LABELS

LABELLED_ROWS = f"SELECT row_id, symbol, computed_at, {MODEL_FEATURES}, next_avg_price, label FROM ({LABELLED})"

LABEL_BALANCE = f"""
    SELECT symbol, count(label) AS samples, count(*) - count(label) AS dropped, count(*) FILTER (label = 1) AS ups,
        avg(label) AS up_share, (SELECT avg(label) FROM ({LABELLED})) AS overall_up_share
    FROM ({WITH_LABELS}) GROUP BY symbol"""

SPLIT_BY_TIME = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (ORDER BY computed_at, row_id) AS position, count(*) OVER () AS n FROM ({LABELLED})
    ), divided AS (
        SELECT *, if(5 * position <= 4 * n, 'train', 'test') AS split FROM numbered
    )
    SELECT row_id, position, label, split, split = 'train' AND [epoch_us(next_computed_at), next_row_id]
        >= (SELECT min([epoch_us(computed_at), row_id]) FROM divided WHERE split = 'test') AS leaks
    FROM divided"""
