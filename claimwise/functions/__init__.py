"""Reusable column expressions.  Each returns a native ``Column`` so it stays inside whole-stage codegen."""

from claimwise.functions.columns import (
    calculate_collection_rate,
    calendar_diff,
    days_between,
    decimal_mean,
    first_of_month,
    money,
    pct,
    safe_currency,
    surrogate_key,
    tier,
)
from claimwise.functions.aging import aging_bucket_label, aging_bucket_sort, assign_aging_bucket, bucket_labels
from claimwise.functions.denial_codes import DENIAL_CATEGORY_CODES, map_denial_category
