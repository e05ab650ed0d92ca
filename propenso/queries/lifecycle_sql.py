"""DuckDB reference SQL for the contents of the published tables."""

from propenso.queries.features_sql import MERGED_FEATURES
from propenso.queries.shared_sql import scored, union_all_sql

PUBLISHED_RELEASES = union_all_sql(
    """SELECT {0} AS release, cust_id, split_id, cc_acct_ind, ck_avg_bal, probability
    FROM {1} JOIN feature_split USING (cust_id) WHERE split_id IN (1, 2)""",
    [(1, scored("feature_snapshot")), (2, scored(f"({MERGED_FEATURES})"))],
)
