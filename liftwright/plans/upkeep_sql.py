"""DuckDB reference queries that fully recompute the expected contents of the incremental tables."""

from liftwright.features.catalog import SELECTED_FEATURES
from liftwright.plans.features_sql import features_sql
from liftwright.plans.loading_sql import CSV_SCAN_FACTS, CSV_SCAN_KEYED

CARDHOLDER_UPSERT = f"""
WITH delivered AS (SELECT * EXCLUDE (line_id) FROM ({CSV_SCAN_KEYED}))
SELECT *, 'kept' AS status FROM cardholders ANTI JOIN delivered USING (client_id)
UNION ALL
SELECT *, 'updated' AS status FROM delivered SEMI JOIN cardholders USING (client_id)
UNION ALL
SELECT *, 'inserted' AS status FROM delivered ANTI JOIN cardholders USING (client_id)
"""

FEATURE_TABLE_REFRESH = features_sql(
    SELECTED_FEATURES,
    purchases=f"(SELECT * FROM purchases UNION ALL SELECT * EXCLUDE (line_id) FROM ({CSV_SCAN_FACTS}))",
)
