"""DuckDB SQL equivalents of the ``training_sets`` queries."""

from starsift.plans.shared_sql import USABLE_REVIEWS

_SAMPLING_CTES = f"""
{USABLE_REVIEWS},
drawn AS (
    SELECT *, (rating >= 3)::INTEGER AS label,
        CASE WHEN rating < 3 THEN 'minority' ELSE 'majority' END AS side,
        ('0x' || md5('split:100:' || review_id)[:8])::BIGINT / 4294967296 < 0.7 AS in_train,
        ('0x' || md5('sample:100:' || review_id)[:8])::BIGINT / 4294967296 < 0.33 AS sampled
    FROM usable)"""

LABELLED_DAY_ROWS = f"""
WITH {_SAMPLING_CTES}
SELECT review_id, arrival_day, rating, content, label, side
FROM drawn WHERE arrival_day = (SELECT max(arrival_day) FROM review_lake)"""

TRAIN_TEST_SPLIT = f"""
WITH {_SAMPLING_CTES}
SELECT review_id, rating, CASE WHEN in_train THEN 'train' ELSE 'test' END AS role FROM drawn"""

REBALANCE_REVIEWS = f"""
WITH {_SAMPLING_CTES} SELECT review_id, rating, content, side FROM drawn WHERE label = 0 OR sampled"""

KEYED_TRAINING_SET = f"""
WITH {_SAMPLING_CTES}
SELECT review_id, label,
    CASE WHEN NOT in_train THEN 'test' WHEN label = 0 OR sampled THEN 'train' ELSE 'dropped' END
        AS role
FROM drawn"""

CLASS_COUNTS = f"""
WITH {_SAMPLING_CTES},
staged AS (
    SELECT side AS stage, rating FROM drawn WHERE in_train
    UNION ALL SELECT 'sampled', rating FROM drawn WHERE in_train AND label = 1 AND sampled
    UNION ALL SELECT 'final', rating FROM drawn WHERE in_train AND (label = 0 OR sampled))
SELECT stage, rating, count(*) AS reviews FROM staged GROUP BY ALL"""

EVALUATE_BASELINE_SCORES = f"""
WITH {USABLE_REVIEWS},
scored AS (
    SELECT arrival_day, rating >= 3 AS positive,
        (SELECT (count(*) FILTER (e.rating >= 3) + 1) / (count(*) + 2) FROM usable e
         WHERE e.product_key = u.product_key AND e.arrival_day < u.arrival_day) AS score
    FROM usable u),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY arrival_day ORDER BY score)
        + (count(*) OVER (PARTITION BY arrival_day, score) - 1) / 2 AS mid_rank
    FROM scored)
SELECT arrival_day,
    count(*) FILTER (score > 0.5 AND positive) AS tp,
    count(*) FILTER (score > 0.5 AND NOT positive) AS fp,
    count(*) FILTER (score <= 0.5 AND NOT positive) AS tn,
    count(*) FILTER (score <= 0.5 AND positive) AS fn,
    (tp + tn) / count(*) AS accuracy,
    (sum(mid_rank) FILTER (positive) - (tp + fn) * (tp + fn + 1) / 2)
        / nullif((tp + fn) * (fp + tn), 0) AS auc
FROM ranked GROUP BY arrival_day"""
