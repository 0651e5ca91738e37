"""Reference SQL (DuckDB dialect) for core warehouse queries, used to test the Spark plans.

The raw feeds are expected as views named after their tables.  Percentages
and means are rounded with exact integer arithmetic because DuckDB divides
decimals as doubles: ``round(n / d)`` half away from zero is
``sign(n) * ((2 * |n| + d) // (2 * d))`` for ``d > 0``.
"""

AS_OF = "DATE '2026-01-01'"


def key_sql(*cols: str) -> str:
    """The key of several values: each hashed by itself, then all together."""
    return f"md5(concat_ws('-', {', '.join(f"coalesce(md5(({c})::VARCHAR), 'null')" for c in cols)}))"


def _cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


def pct_sql(a: str, b: str, money: bool = True) -> str:
    """round(100 * a / b, 2) half away from zero when b > 0, else 0, as decimal(18,2)."""
    n, d = (_cents(a), _cents(b)) if money else (f"CAST(({a}) AS HUGEINT)", f"CAST(({b}) AS HUGEINT)")
    r = f"(sign({n}) * ((2 * abs({n}) * 10000 + {d}) // (2 * {d})))"
    return f"(CASE WHEN ({b}) > 0 THEN CAST({r} AS DECIMAL(38,0)) * 0.01::DECIMAL(3,2) ELSE 0 END)::DECIMAL(18,2)"


def ratio_sql(n: str, d: str, places: int) -> str:
    """round(n / d, places) half away from zero for integer ``n`` and ``d > 0``, NULL when ``d`` is not positive."""
    r = f"(sign({n}) * ((2 * abs({n}) + ({d})) // (2 * ({d}))))"
    unit = "0." + "0" * (places - 1) + "1"
    return f"(CASE WHEN ({d}) > 0 THEN CAST({r} AS DECIMAL(38,0)) * {unit}::DECIMAL({places + 1},{places}) END)"


def mean1_sql(x: str) -> str:
    """Mean of the non-NULL integer values rounded to one place half away from zero, decimal(18,1)."""
    s, c = f"CAST(sum({x}) AS HUGEINT)", f"count({x})"
    r = f"(sign({s}) * ((2 * abs({s}) * 10 + {c}) // (2 * {c})))"
    return f"(CASE WHEN {c} > 0 THEN CAST({r} AS DECIMAL(38,0)) * 0.1::DECIMAL(2,1) END)::DECIMAL(18,1)"


# Staged and current-version feeds, the per-claim rollups and the dimension keys.
CURRENT_CTES = f"""
stg_claims AS (
  SELECT claim_id, claim_line_id, patient_id, provider_id, payer_id,
         upper(trim(procedure_code)) AS procedure_code,
         upper(trim(diagnosis_code_primary)) AS diagnosis_code_primary,
         coalesce(upper(trim(diagnosis_code_secondary)), '') AS diagnosis_code_secondary,
         service_date, submission_date, round(billed_amount, 2)::DECIMAL(18,2) AS billed_amount,
         lower(trim(claim_status)) AS claim_status, place_of_service_code, _loaded_at
  FROM claims WHERE claim_id IS NOT NULL),
lines AS (
  SELECT * FROM stg_claims
  QUALIFY row_number() OVER (PARTITION BY claim_id, claim_line_id ORDER BY _loaded_at DESC) = 1),
pays AS (
  SELECT payment_id, claim_id, payer_id, payment_date,
         round(paid_amount, 2)::DECIMAL(18,2) AS paid_amount,
         round(allowed_amount, 2)::DECIMAL(18,2) AS allowed_amount,
         round(adjustment_amount, 2)::DECIMAL(18,2) AS adjustment_amount,
         round(patient_responsibility, 2)::DECIMAL(18,2) AS patient_responsibility,
         lower(trim(payment_method)) AS payment_method, check_eft_number,
         round(paid_amount + patient_responsibility, 2)::DECIMAL(18,2) AS total_expected_collection, _loaded_at
  FROM payments WHERE payment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _loaded_at DESC) = 1),
dens AS (
  SELECT denial_id, claim_id, denial_date, upper(trim(denial_reason_code)) AS denial_reason_code,
         coalesce(upper(trim(remark_code)), '') AS remark_code,
         round(denied_amount, 2)::DECIMAL(18,2) AS denied_amount,
         coalesce(lower(trim(appeal_status)), 'none') AS appeal_status, appeal_date, appeal_resolution_date,
         (appeal_status IS NOT NULL AND lower(trim(appeal_status)) <> 'none') AS is_appealed,
         coalesce(lower(trim(appeal_status)) = 'overturned', false) AS is_appeal_overturned, _loaded_at
  FROM denials WHERE denial_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY denial_id ORDER BY _loaded_at DESC) = 1),
pay_roll AS (
  SELECT claim_id, sum(paid_amount)::DECIMAL(18,2) AS total_paid_amount,
         sum(allowed_amount)::DECIMAL(18,2) AS total_allowed_amount,
         sum(adjustment_amount)::DECIMAL(18,2) AS total_adjustment_amount,
         sum(patient_responsibility)::DECIMAL(18,2) AS total_patient_responsibility,
         min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date,
         count(*) AS payment_count
  FROM pays GROUP BY claim_id),
den_roll AS (
  SELECT claim_id, count(*) AS denial_count, sum(denied_amount)::DECIMAL(18,2) AS total_denied_amount,
         bool_or(is_appealed) AS has_appeal, bool_or(is_appeal_overturned) AS has_successful_appeal,
         min(denial_date) AS first_denial_date
  FROM dens GROUP BY claim_id),
pat_keys AS (SELECT DISTINCT patient_id, md5(patient_id) AS patient_key FROM patients WHERE patient_id IS NOT NULL),
prov_keys AS (SELECT DISTINCT provider_id, md5(provider_id) AS provider_key FROM providers WHERE provider_id IS NOT NULL),
payer_keys AS (SELECT DISTINCT payer_id, md5(payer_id) AS payer_key FROM payers WHERE payer_id IS NOT NULL),
proc_keys AS (
  SELECT DISTINCT upper(trim(procedure_code)) AS procedure_code, md5(upper(trim(procedure_code))) AS procedure_key
  FROM procedure_codes WHERE procedure_code IS NOT NULL)
"""

# Claim-line fact: each current line with its claim's payment and denial totals.
FCT_CLAIMS_BODY = f"""
fct_claims AS (
  SELECT {key_sql('l.claim_id', 'l.claim_line_id')} AS claim_key,
         l.claim_id, l.claim_line_id, pk.patient_key, vk.provider_key, yk.payer_key, ck.procedure_key,
         l.service_date, l.submission_date, l.procedure_code, l.diagnosis_code_primary, l.diagnosis_code_secondary,
         l.claim_status, l.place_of_service_code, l.billed_amount,
         coalesce(p.total_paid_amount, 0)::DECIMAL(18,2) AS paid_amount,
         coalesce(p.total_allowed_amount, 0)::DECIMAL(18,2) AS allowed_amount,
         coalesce(p.total_adjustment_amount, 0)::DECIMAL(18,2) AS adjustment_amount,
         coalesce(p.total_patient_responsibility, 0)::DECIMAL(18,2) AS patient_responsibility,
         coalesce(p.payment_count, 0) AS payment_count,
         coalesce(d.total_denied_amount, 0)::DECIMAL(18,2) AS denied_amount,
         coalesce(d.denial_count, 0) AS denial_count,
         coalesce(d.has_appeal, false) AS has_appeal,
         coalesce(d.has_successful_appeal, false) AS has_successful_appeal,
         (l.billed_amount - coalesce(p.total_paid_amount, 0))::DECIMAL(18,2) AS outstanding_balance,
         {pct_sql("coalesce(p.total_paid_amount, 0)", "l.billed_amount")} AS collection_rate_pct,
         {pct_sql("coalesce(p.total_allowed_amount, 0)", "l.billed_amount")} AS allowed_rate_pct,
         p.first_payment_date, p.last_payment_date, d.first_denial_date,
         datediff('day', l.submission_date, coalesce(p.first_payment_date, {AS_OF})) AS days_to_first_payment,
         datediff('day', l.service_date, l.submission_date) AS days_service_to_submission,
         coalesce(l.claim_status = 'denied', false) AS is_denied,
         coalesce(l.claim_status = 'paid', false) AS is_paid,
         coalesce(l.claim_status = 'submitted', false) AS is_pending,
         coalesce(d.denial_count, 0) > 0 AS has_denial_history,
         l._loaded_at
  FROM lines l
  LEFT JOIN pay_roll p ON p.claim_id = l.claim_id
  LEFT JOIN den_roll d ON d.claim_id = l.claim_id
  LEFT JOIN pat_keys pk ON pk.patient_id = l.patient_id
  LEFT JOIN prov_keys vk ON vk.provider_id = l.provider_id
  LEFT JOIN payer_keys yk ON yk.payer_id = l.payer_id
  LEFT JOIN proc_keys ck ON ck.procedure_code = l.procedure_code)
"""

CLAIM_PAYMENT_ROLLUP_SQL = f"WITH {CURRENT_CTES} SELECT * FROM pay_roll"

CLAIM_DENIAL_ROLLUP_SQL = f"WITH {CURRENT_CTES} SELECT * FROM den_roll"

FCT_CLAIMS_SQL = f"WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY} SELECT * FROM fct_claims"

# Per payer and service month: volumes, totals, rates, status counts and mean lags.
PAYER_MONTHLY_METRICS_SQL = f"""WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY},
g AS (
  SELECT payer_key, date_trunc('month', service_date)::DATE AS service_month,
         count(DISTINCT claim_id) AS total_claims, count(DISTINCT claim_line_id) AS total_claim_lines,
         sum(billed_amount)::DECIMAL(18,2) AS total_billed, sum(paid_amount)::DECIMAL(18,2) AS total_paid,
         sum(allowed_amount)::DECIMAL(18,2) AS total_allowed, sum(adjustment_amount)::DECIMAL(18,2) AS total_adjustments,
         sum(denied_amount)::DECIMAL(18,2) AS total_denied,
         sum(patient_responsibility)::DECIMAL(18,2) AS total_patient_responsibility,
         sum(outstanding_balance)::DECIMAL(18,2) AS total_outstanding,
         count(*) FILTER (WHERE is_denied) AS denied_claims,
         count(*) FILTER (WHERE has_denial_history) AS claims_with_denials,
         count(*) FILTER (WHERE is_paid) AS paid_claims,
         count(*) FILTER (WHERE is_pending) AS pending_claims,
         {mean1_sql("days_to_first_payment")} AS avg_days_to_payment,
         {mean1_sql("days_service_to_submission")} AS avg_days_to_submit
  FROM fct_claims GROUP BY 1, 2)
SELECT payer_key, service_month, total_claims, total_claim_lines, total_billed, total_paid, total_allowed,
       total_adjustments, total_denied, total_patient_responsibility, total_outstanding,
       {pct_sql("total_paid", "total_billed")} AS collection_rate_pct,
       denied_claims, claims_with_denials, paid_claims, pending_claims,
       {pct_sql("denied_claims", "total_claims", money=False)} AS denial_rate_pct,
       avg_days_to_payment, avg_days_to_submit
FROM g
"""

# Open receivables per aging bucket (default edges 30/60/90/120 days).
AGING_DISTRIBUTION_SQL = f"""WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY},
aged AS (
  SELECT outstanding_balance, datediff('day', submission_date, {AS_OF}) AS d
  FROM fct_claims WHERE NOT is_paid AND NOT is_denied AND outstanding_balance > 0),
b AS (
  SELECT outstanding_balance,
         CASE WHEN d <= 30 THEN 1 WHEN d <= 60 THEN 2 WHEN d <= 90 THEN 3 WHEN d <= 120 THEN 4 ELSE 5 END AS s
  FROM aged)
SELECT CASE s WHEN 1 THEN '0-30 days' WHEN 2 THEN '31-60 days' WHEN 3 THEN '61-90 days'
              WHEN 4 THEN '91-120 days' ELSE '121+ days' END AS aging_bucket,
       s AS aging_bucket_sort, count(*)::INTEGER AS claim_count,
       round(sum(outstanding_balance), 2)::DOUBLE AS balance
FROM b GROUP BY s ORDER BY s
"""

# Raw rows per feed.
SOURCE_ROW_COUNTS_SQL = """
SELECT 'claims' AS source_table, count(*) AS row_count FROM claims
UNION ALL SELECT 'denials', count(*) FROM denials
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'payers', count(*) FROM payers
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'procedure_codes', count(*) FROM procedure_codes
UNION ALL SELECT 'providers', count(*) FROM providers
ORDER BY source_table
"""

# Lines paid more than 5% above their billed amount.
CHECK_OVERPAYMENT_SQL = f"""WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY}
SELECT claim_id, claim_line_id, billed_amount, paid_amount,
       {pct_sql("paid_amount - billed_amount", "billed_amount")} AS overpayment_pct
FROM fct_claims WHERE billed_amount > 0 AND paid_amount > billed_amount * 1.05
"""


# Denial fact: each current denial once per current line of its claim.
FCT_DENIALS_BODY = """
fct_denials AS (
  SELECT d.denial_id, d.claim_id, f.claim_line_id, f.patient_key, f.provider_key, f.payer_key, f.procedure_key,
         d.denial_date, d.denial_reason_code, coalesce(c.denial_description, 'Unknown') AS denial_description,
         coalesce(c.denial_category, 'Uncategorized') AS denial_category, d.remark_code, d.denied_amount,
         d.appeal_status, d.appeal_date, d.appeal_resolution_date, d.is_appealed, d.is_appeal_overturned,
         f.service_date, f.submission_date, f.billed_amount,
         datediff('day', f.submission_date, d.denial_date) AS days_submission_to_denial,
         datediff('day', d.denial_date, d.appeal_date) AS days_denial_to_appeal,
         datediff('day', d.appeal_date, d.appeal_resolution_date) AS days_appeal_to_resolution,
         CASE WHEN d.denied_amount >= 10000 THEN 'critical' WHEN d.denied_amount >= 5000 THEN 'high'
              WHEN d.denied_amount >= 1000 THEN 'medium' ELSE 'low' END AS denial_impact_tier
  FROM dens d
  LEFT JOIN fct_claims f ON f.claim_id = d.claim_id
  LEFT JOIN denial_reason_codes c ON c.denial_code = d.denial_reason_code)
"""

FCT_DENIALS_SQL = f"WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY}, {FCT_DENIALS_BODY} SELECT * FROM fct_denials"

# Payer attributes of the current payer rows.
DIM_PAYERS_BODY = """
dim_payers AS (
  SELECT md5(payer_id) AS payer_key, payer_id, trim(payer_name) AS payer_name, lower(trim(plan_type)) AS plan_type,
         lower(trim(payer_category)) AS payer_category, contract_effective_date, contract_end_date,
         round(contracted_rate_pct, 2)::DECIMAL(18,2) AS contracted_rate_pct,
         coalesce(contract_end_date IS NULL OR contract_end_date >= DATE '2026-01-01', false) AS is_contract_active,
         CASE WHEN round(contracted_rate_pct, 2) >= 80 THEN 'tier_1_high'
              WHEN round(contracted_rate_pct, 2) >= 60 THEN 'tier_2_medium'
              WHEN round(contracted_rate_pct, 2) >= 40 THEN 'tier_3_low' ELSE 'tier_4_minimal' END AS reimbursement_tier,
         coalesce(lower(trim(payer_category)) = 'government', false) AS is_government_payer
  FROM payers WHERE payer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY payer_id ORDER BY _loaded_at DESC) = 1)
"""

DIM_PAYERS_SQL = f"WITH {DIM_PAYERS_BODY} SELECT * FROM dim_payers"

_VARIANCE_N = "(10000 * CAST(p.paid_amount * 100 AS HUGEINT) - CAST(y.contracted_rate_pct * 100 AS HUGEINT) * CAST(f.billed_amount * 100 AS HUGEINT))"

# Payment fact: each current payment once per current line of its claim.
FCT_PAYMENTS_BODY = f"""
fct_payments AS (
  SELECT p.payment_id, p.claim_id, f.claim_line_id, y.payer_key, f.provider_key, p.payment_date, p.paid_amount,
         p.allowed_amount, p.adjustment_amount, p.patient_responsibility, p.total_expected_collection,
         p.payment_method, p.check_eft_number, f.service_date, f.submission_date, f.billed_amount,
         CASE WHEN p.paid_amount IS NOT NULL THEN {pct_sql("p.paid_amount", "f.billed_amount")} END AS reimbursement_rate_pct,
         CASE WHEN p.paid_amount IS NOT NULL THEN {pct_sql("p.paid_amount", "p.allowed_amount")} END AS paid_to_allowed_pct,
         (CASE WHEN f.billed_amount > 0 AND y.contracted_rate_pct > 0
               THEN {ratio_sql(_VARIANCE_N, "CAST(f.billed_amount * 100 AS HUGEINT)", 2)} END)::DECIMAL(18,2)
           AS contract_variance_pct,
         datediff('day', f.submission_date, p.payment_date) AS days_to_payment,
         CASE WHEN p.paid_amount >= f.billed_amount THEN 'full_payment' WHEN p.paid_amount > 0 THEN 'partial_payment'
              ELSE 'zero_payment' END AS payment_classification
  FROM pays p
  LEFT JOIN fct_claims f ON f.claim_id = p.claim_id
  LEFT JOIN dim_payers y ON y.payer_id = p.payer_id)
"""

FCT_PAYMENTS_SQL = (f"WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY}, {DIM_PAYERS_BODY}, {FCT_PAYMENTS_BODY} "
                    "SELECT * FROM fct_payments")

# Monthly denial analytics per payer and category.
MART_DENIAL_SUMMARY_SQL = f"""WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY}, {FCT_DENIALS_BODY},
g AS (
  SELECT payer_key, denial_category, date_trunc('month', denial_date)::DATE AS denial_month,
         count(*) AS total_denials, count(DISTINCT claim_id) AS unique_claims_denied,
         sum(denied_amount) AS s_denied, count(denied_amount) AS n_denied, max(denied_amount) AS max_denied_amount,
         sum(billed_amount) AS s_billed,
         count(*) FILTER (WHERE is_appealed) AS appeals_submitted,
         count(*) FILTER (WHERE is_appeal_overturned) AS appeals_overturned,
         coalesce(sum(CASE WHEN is_appeal_overturned THEN denied_amount ELSE 0 END), 0) AS recovered,
         {mean1_sql("days_submission_to_denial")} AS avg_days_to_denial,
         {mean1_sql("days_denial_to_appeal")} AS avg_days_to_appeal,
         {mean1_sql("days_appeal_to_resolution")} AS avg_days_to_resolution,
         count(*) FILTER (WHERE denial_impact_tier = 'critical') AS critical_denials,
         count(*) FILTER (WHERE denial_impact_tier = 'high') AS high_impact_denials,
         count(*) FILTER (WHERE denial_impact_tier = 'medium') AS medium_impact_denials,
         count(*) FILTER (WHERE denial_impact_tier = 'low') AS low_impact_denials,
         string_agg(DISTINCT denial_reason_code, ', ' ORDER BY denial_reason_code) AS denial_reason_codes_list
  FROM fct_denials GROUP BY 1, 2, 3)
SELECT payer_key, denial_category, denial_month, total_denials, unique_claims_denied,
       s_denied::DECIMAL(18,2) AS total_denied_amount,
       {ratio_sql("CAST(s_denied * 100 AS HUGEINT)", "n_denied", 2)}::DECIMAL(18,2) AS avg_denied_amount,
       max_denied_amount::DECIMAL(18,2) AS max_denied_amount, s_billed::DECIMAL(18,2) AS total_billed_amount,
       {pct_sql("s_denied", "s_billed")} AS denial_rate_pct, appeals_submitted, appeals_overturned,
       {pct_sql("appeals_overturned", "appeals_submitted", money=False)} AS appeal_overturn_rate_pct,
       recovered::DECIMAL(18,2) AS recovered_through_appeals, avg_days_to_denial, avg_days_to_appeal,
       avg_days_to_resolution, critical_denials, high_impact_denials, medium_impact_denials, low_impact_denials,
       denial_reason_codes_list
FROM g
"""

_PAYER_METRICS_G = PAYER_MONTHLY_METRICS_SQL.split("WITH ", 1)[1]

# Monthly payer scorecard with payer attributes, variance and score.
MART_PAYER_PERFORMANCE_SQL = f"""WITH {DIM_PAYERS_BODY}, metrics AS (WITH {_PAYER_METRICS_G})
SELECT {key_sql('m.payer_key', 'm.service_month')} AS payer_performance_key,
       m.payer_key, m.service_month, y.payer_name, y.plan_type, y.payer_category, y.contracted_rate_pct,
       y.reimbursement_tier, y.is_government_payer, m.total_claims, m.total_claim_lines, m.total_billed, m.total_paid,
       m.total_allowed, m.total_adjustments, m.total_denied, m.total_patient_responsibility, m.total_outstanding,
       m.collection_rate_pct,
       (CASE WHEN y.contracted_rate_pct > 0 THEN m.collection_rate_pct - y.contracted_rate_pct END)::DECIMAL(18,2)
         AS contract_performance_variance_pct,
       m.denied_claims, m.claims_with_denials, m.denial_rate_pct, m.avg_days_to_payment, m.avg_days_to_submit,
       m.paid_claims, m.pending_claims,
       round(0.4 * m.collection_rate_pct + 0.3 * (100 - m.denial_rate_pct)
             + 0.3 * CASE WHEN m.avg_days_to_payment <= 30 THEN 100 WHEN m.avg_days_to_payment <= 60 THEN 75
                          WHEN m.avg_days_to_payment <= 90 THEN 50 ELSE 25 END, 1)::DECIMAL(18,1)
         AS payer_performance_score
FROM metrics m LEFT JOIN dim_payers y ON y.payer_key = m.payer_key
"""

# Provider monthly revenue measures.
PROVIDER_REVENUE_BODY = f"""
rev_g AS (
  SELECT provider_key, date_trunc('month', service_date)::DATE AS revenue_month,
         sum(billed_amount)::DECIMAL(18,2) AS gross_charges, sum(paid_amount)::DECIMAL(18,2) AS net_collections,
         sum(allowed_amount)::DECIMAL(18,2) AS total_allowed,
         sum(adjustment_amount)::DECIMAL(18,2) AS contractual_adjustments,
         sum(denied_amount)::DECIMAL(18,2) AS denial_write_offs,
         sum(patient_responsibility)::DECIMAL(18,2) AS patient_revenue,
         count(DISTINCT claim_id) AS claim_volume, count(DISTINCT claim_line_id) AS line_item_volume,
         count(*) FILTER (WHERE is_denied) AS denied_rows,
         count(*) FILTER (WHERE is_paid AND NOT has_denial_history) AS first_pass_rows,
         count(*) FILTER (WHERE is_paid AND NOT has_denial_history AND days_to_first_payment <= 30) AS clean_rows,
         {mean1_sql("days_to_first_payment")} AS avg_days_in_ar
  FROM fct_claims GROUP BY 1, 2),
provider_monthly_revenue AS (
  SELECT provider_key, revenue_month, gross_charges, net_collections, total_allowed, contractual_adjustments,
         denial_write_offs, patient_revenue, claim_volume, line_item_volume,
         {pct_sql("net_collections", "gross_charges")} AS gross_collection_rate,
         {pct_sql("net_collections", "total_allowed")} AS net_collection_rate,
         coalesce({ratio_sql("CAST(net_collections * 100 AS HUGEINT)", "claim_volume", 2)}, 0)::DECIMAL(18,2)
           AS avg_revenue_per_claim,
         {pct_sql("denied_rows", "claim_volume", money=False)} AS denial_rate,
         {pct_sql("first_pass_rows", "claim_volume", money=False)} AS first_pass_resolution_rate,
         {pct_sql("clean_rows", "claim_volume", money=False)} AS clean_claim_rate,
         avg_days_in_ar
  FROM rev_g)
"""

PROVIDER_MONTHLY_REVENUE_SQL = (f"WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY}, {PROVIDER_REVENUE_BODY} "
                                "SELECT * FROM provider_monthly_revenue")

# Open receivables per provider, pivoted by aging bucket.
PROVIDER_AR_BODY = f"""
aging AS (
  SELECT provider_key, outstanding_balance, datediff('day', submission_date, {AS_OF}) AS d
  FROM fct_claims WHERE NOT is_paid AND NOT is_denied AND outstanding_balance > 0),
provider_ar_summary AS (
  SELECT provider_key, sum(outstanding_balance)::DECIMAL(18,2) AS total_ar_balance,
         coalesce(sum(outstanding_balance) FILTER (WHERE d <= 30), 0)::DECIMAL(18,2) AS ar_0_30,
         coalesce(sum(outstanding_balance) FILTER (WHERE d > 30 AND d <= 60), 0)::DECIMAL(18,2) AS ar_31_60,
         coalesce(sum(outstanding_balance) FILTER (WHERE d > 60 AND d <= 90), 0)::DECIMAL(18,2) AS ar_61_90,
         coalesce(sum(outstanding_balance) FILTER (WHERE d > 90 AND d <= 120), 0)::DECIMAL(18,2) AS ar_91_120,
         coalesce(sum(outstanding_balance) FILTER (WHERE d > 120 OR d IS NULL), 0)::DECIMAL(18,2) AS ar_120_plus,
         count(*) FILTER (WHERE d > 120) AS at_risk_claims,
         {mean1_sql("d")} AS avg_days_outstanding
  FROM aging GROUP BY provider_key)
"""

PROVIDER_AR_SUMMARY_SQL = (f"WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY}, {PROVIDER_AR_BODY} "
                           "SELECT * FROM provider_ar_summary")

# Monthly provider KPIs with current receivables and the health score.
DIM_PROVIDERS_BODY = """
dim_providers AS (
  SELECT md5(provider_id) AS provider_key, trim(provider_name) AS provider_name, trim(specialty) AS specialty,
         CASE WHEN trim(specialty) IN ('Family Medicine', 'Internal Medicine', 'Pediatrics', 'General Practice')
                THEN 'Primary Care'
              WHEN trim(specialty) IN ('Cardiology', 'Orthopedics', 'Neurology', 'Oncology', 'Gastroenterology',
                                       'Pulmonology', 'Endocrinology', 'Rheumatology', 'Nephrology', 'Dermatology')
                THEN 'Specialty'
              WHEN trim(specialty) IN ('General Surgery', 'Orthopedic Surgery', 'Cardiovascular Surgery',
                                       'Neurosurgery') THEN 'Surgical'
              WHEN trim(specialty) IN ('Emergency Medicine', 'Urgent Care') THEN 'Emergency'
              WHEN trim(specialty) IN ('Radiology', 'Pathology', 'Anesthesiology') THEN 'Ancillary'
              ELSE 'Other' END AS specialty_category,
         trim(practice_name) AS practice_name
  FROM providers WHERE provider_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY _loaded_at DESC) = 1)
"""

MART_REVENUE_KPIS_SQL = f"""WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY}, {PROVIDER_REVENUE_BODY}, {PROVIDER_AR_BODY},
{DIM_PROVIDERS_BODY}
SELECT {key_sql('r.provider_key', 'r.revenue_month')} AS revenue_kpi_key,
       r.provider_key, r.revenue_month, p.provider_name, p.specialty, p.specialty_category, p.practice_name,
       r.gross_charges, r.net_collections, r.total_allowed, r.contractual_adjustments, r.denial_write_offs,
       r.patient_revenue, r.claim_volume, r.line_item_volume, r.gross_collection_rate, r.net_collection_rate,
       r.avg_revenue_per_claim, r.denial_rate,
       r.first_pass_resolution_rate, r.clean_claim_rate, r.avg_days_in_ar,
       coalesce(a.total_ar_balance, 0)::DECIMAL(18,2) AS total_ar_balance,
       coalesce(a.ar_0_30, 0)::DECIMAL(18,2) AS ar_0_30, coalesce(a.ar_31_60, 0)::DECIMAL(18,2) AS ar_31_60,
       coalesce(a.ar_61_90, 0)::DECIMAL(18,2) AS ar_61_90,
       coalesce(a.ar_91_120, 0)::DECIMAL(18,2) AS ar_91_120, coalesce(a.ar_120_plus, 0)::DECIMAL(18,2) AS ar_120_plus,
       coalesce(a.at_risk_claims, 0) AS at_risk_claims,
       coalesce(a.avg_days_outstanding, 0)::DECIMAL(18,1) AS avg_days_outstanding,
       {pct_sql("coalesce(a.ar_91_120, 0) + coalesce(a.ar_120_plus, 0)", "coalesce(a.total_ar_balance, 0)")}
         AS ar_over_90_pct,
       round(0.25 * r.net_collection_rate + 0.25 * r.first_pass_resolution_rate + 0.20 * (100 - r.denial_rate)
             + 0.15 * r.clean_claim_rate
             + 0.15 * CASE WHEN r.avg_days_in_ar <= 25 THEN 100 WHEN r.avg_days_in_ar <= 40 THEN 80
                           WHEN r.avg_days_in_ar <= 60 THEN 60 WHEN r.avg_days_in_ar <= 90 THEN 40 ELSE 20 END, 1)
         ::DECIMAL(18,1) AS revenue_health_score
FROM provider_monthly_revenue r
LEFT JOIN dim_providers p ON p.provider_key = r.provider_key
LEFT JOIN provider_ar_summary a ON a.provider_key = r.provider_key
"""


# Staging views.
STG_CLAIMS_SQL = f"WITH {CURRENT_CTES} SELECT * FROM stg_claims"

STG_PAYMENTS_SQL = """
SELECT payment_id, claim_id, payer_id, payment_date,
       round(paid_amount, 2)::DECIMAL(18,2) AS paid_amount, round(allowed_amount, 2)::DECIMAL(18,2) AS allowed_amount,
       round(adjustment_amount, 2)::DECIMAL(18,2) AS adjustment_amount,
       round(patient_responsibility, 2)::DECIMAL(18,2) AS patient_responsibility,
       lower(trim(payment_method)) AS payment_method, check_eft_number,
       round(paid_amount + patient_responsibility, 2)::DECIMAL(18,2) AS total_expected_collection, _loaded_at
FROM payments WHERE payment_id IS NOT NULL
"""

STG_DENIALS_SQL = """
SELECT denial_id, claim_id, denial_date, upper(trim(denial_reason_code)) AS denial_reason_code,
       coalesce(upper(trim(remark_code)), '') AS remark_code, round(denied_amount, 2)::DECIMAL(18,2) AS denied_amount,
       coalesce(lower(trim(appeal_status)), 'none') AS appeal_status, appeal_date, appeal_resolution_date,
       (appeal_status IS NOT NULL AND lower(trim(appeal_status)) <> 'none') AS is_appealed,
       coalesce(lower(trim(appeal_status)) = 'overturned', false) AS is_appeal_overturned, _loaded_at
FROM denials WHERE denial_id IS NOT NULL
"""

STG_PATIENTS_SQL = """
SELECT patient_id, date_of_birth, lower(trim(gender)) AS gender, zip_code, primary_payer_id, secondary_payer_id,
       coverage_start_date, coverage_end_date,
       CASE WHEN 2026 - year(date_of_birth) < 18 THEN 'pediatric' WHEN 2026 - year(date_of_birth) < 40 THEN '18-39'
            WHEN 2026 - year(date_of_birth) < 65 THEN '40-64' ELSE '65+' END AS age_group,
       coalesce(coverage_end_date IS NULL OR coverage_end_date >= DATE '2026-01-01', false) AS has_active_coverage,
       _loaded_at
FROM patients WHERE patient_id IS NOT NULL
"""

STG_PROCEDURES_SQL = """
SELECT upper(trim(procedure_code)) AS procedure_code, trim(procedure_description) AS procedure_description,
       lower(trim(procedure_category)) AS procedure_category, lower(trim(code_type)) AS code_type,
       round(standard_charge, 2)::DECIMAL(18,2) AS standard_charge,
       round(coalesce(rvu_work, 0), 2)::DECIMAL(18,2) AS rvu_work,
       round(coalesce(rvu_practice, 0), 2)::DECIMAL(18,2) AS rvu_practice,
       round(coalesce(rvu_malpractice, 0), 2)::DECIMAL(18,2) AS rvu_malpractice,
       round(coalesce(rvu_work, 0) + coalesce(rvu_practice, 0) + coalesce(rvu_malpractice, 0), 2)::DECIMAL(18,2)
         AS rvu_total,
       _loaded_at
FROM procedure_codes WHERE procedure_code IS NOT NULL
"""

# Current patient dimension.
DIM_PATIENTS_SQL = f"""WITH s AS ({STG_PATIENTS_SQL}),
cur AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY _loaded_at DESC) = 1)
SELECT md5(patient_id) AS patient_key, patient_id, date_of_birth, gender, zip_code, age_group, primary_payer_id,
       secondary_payer_id, coverage_start_date, coverage_end_date, has_active_coverage,
       secondary_payer_id IS NOT NULL AS has_secondary_insurance,
       CAST(12 * (year(coalesce(coverage_end_date, DATE '2026-01-01')) - year(coverage_start_date))
            + month(coalesce(coverage_end_date, DATE '2026-01-01')) - month(coverage_start_date) AS INTEGER)
         AS coverage_duration_months
FROM cur
"""

# Monthly revenue trend over the provider KPI rows.
REVENUE_TREND_SQL = f"""WITH kpis AS (
  WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY}, {PROVIDER_REVENUE_BODY}, {PROVIDER_AR_BODY}
  SELECT r.*, round(0.25 * r.net_collection_rate + 0.25 * r.first_pass_resolution_rate + 0.20 * (100 - r.denial_rate)
             + 0.15 * r.clean_claim_rate
             + 0.15 * CASE WHEN r.avg_days_in_ar <= 25 THEN 100 WHEN r.avg_days_in_ar <= 40 THEN 80
                           WHEN r.avg_days_in_ar <= 60 THEN 60 WHEN r.avg_days_in_ar <= 90 THEN 40 ELSE 20 END, 1)
             ::DECIMAL(18,1) AS revenue_health_score
  FROM provider_monthly_revenue r)
SELECT strftime(revenue_month, '%Y-%m') AS month,
       round(sum(gross_charges), 2)::DOUBLE AS gross_charges, round(sum(net_collections), 2)::DOUBLE AS net_collections,
       {ratio_sql("CAST(sum(gross_collection_rate) * 100 AS HUGEINT) * 10", "count(gross_collection_rate) * 100", 1)}::DOUBLE
         AS collection_rate,
       {ratio_sql("CAST(sum(denial_rate) * 100 AS HUGEINT) * 10", "count(denial_rate) * 100", 1)}::DOUBLE AS denial_rate,
       {ratio_sql("CAST(sum(avg_days_in_ar) * 100 AS HUGEINT) * 10", "count(avg_days_in_ar) * 100", 1)}::DOUBLE
         AS avg_days_in_ar,
       {ratio_sql("CAST(sum(revenue_health_score) * 100 AS HUGEINT) * 10", "count(revenue_health_score) * 100", 1)}::DOUBLE
         AS health_score
FROM kpis GROUP BY 1 ORDER BY 1
"""

# Lines serviced after submission.
CHECK_SERVICE_BEFORE_SUBMISSION_SQL = f"""WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY}
SELECT claim_id, claim_line_id, service_date, submission_date,
       datediff('day', service_date, submission_date) AS days_diff
FROM fct_claims WHERE service_date > submission_date
"""

# Denied lines whose claim has no denial row.
CHECK_DENIED_HAVE_DENIALS_SQL = f"""WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY}, {FCT_DENIALS_BODY}
SELECT f.claim_id, f.claim_line_id, f.claim_status FROM fct_claims f
WHERE f.is_denied AND NOT EXISTS (SELECT 1 FROM fct_denials d WHERE d.claim_id = f.claim_id)
"""

# Versions per feed and natural key.
CURRENT_VERSIONS_SQL = """
SELECT 'claims' AS source_table, coalesce(claim_id, '') || '|' || coalesce(claim_line_id, '') AS record_key,
       count(*) AS versions, max(_loaded_at) AS latest_loaded_at
FROM claims WHERE claim_id IS NOT NULL GROUP BY claim_id, claim_line_id
UNION ALL SELECT 'payments', payment_id, count(*), max(_loaded_at) FROM payments WHERE payment_id IS NOT NULL GROUP BY 2
UNION ALL SELECT 'denials', denial_id, count(*), max(_loaded_at) FROM denials WHERE denial_id IS NOT NULL GROUP BY 2
UNION ALL SELECT 'patients', patient_id, count(*), max(_loaded_at) FROM patients WHERE patient_id IS NOT NULL GROUP BY 2
UNION ALL SELECT 'providers', provider_id, count(*), max(_loaded_at) FROM providers WHERE provider_id IS NOT NULL GROUP BY 2
UNION ALL SELECT 'payers', payer_id, count(*), max(_loaded_at) FROM payers WHERE payer_id IS NOT NULL GROUP BY 2
"""


def mean1_dec_sql(x: str) -> str:
    """Mean of non-NULL decimals (at most two places) rounded to one place half away from zero."""
    return ratio_sql(f"CAST(sum({x}) * 100 AS HUGEINT) * 10", f"count({x}) * 100", 1)


# Open receivables snapshot with age, bucket and risk (default edges).
FCT_AGING_SQL = f"""WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY},
a AS (SELECT *, datediff('day', submission_date, {AS_OF}) AS d FROM fct_claims
      WHERE NOT is_paid AND NOT is_denied AND outstanding_balance > 0)
SELECT claim_id, claim_line_id, patient_key, provider_key, payer_key, procedure_key, service_date, submission_date,
       billed_amount, paid_amount, outstanding_balance, d AS days_outstanding,
       CASE WHEN d <= 30 THEN '0-30 days' WHEN d <= 60 THEN '31-60 days' WHEN d <= 90 THEN '61-90 days'
            WHEN d <= 120 THEN '91-120 days' ELSE '121+ days' END AS aging_bucket,
       CASE WHEN d <= 30 THEN 1 WHEN d <= 60 THEN 2 WHEN d <= 90 THEN 3 WHEN d <= 120 THEN 4 ELSE 5 END
         AS aging_bucket_sort,
       coalesce(d > 120, false) AS is_at_risk,
       CASE WHEN d > 120 AND outstanding_balance > 5000 THEN 'critical' WHEN d > 90 THEN 'high'
            WHEN d > 30 THEN 'medium' ELSE 'low' END AS collection_risk_level
FROM a
"""

# Current provider dimension with specialty group.
DIM_PROVIDERS_SQL = """
SELECT md5(provider_id) AS provider_key, provider_id, npi, trim(provider_name) AS provider_name,
       lower(trim(provider_type)) AS provider_type, trim(specialty) AS specialty,
       CASE WHEN trim(specialty) IN ('Family Medicine', 'Internal Medicine', 'Pediatrics', 'General Practice')
              THEN 'Primary Care'
            WHEN trim(specialty) IN ('Cardiology', 'Orthopedics', 'Neurology', 'Oncology', 'Gastroenterology',
                                     'Pulmonology', 'Endocrinology', 'Rheumatology', 'Nephrology', 'Dermatology')
              THEN 'Specialty'
            WHEN trim(specialty) IN ('General Surgery', 'Orthopedic Surgery', 'Cardiovascular Surgery',
                                     'Neurosurgery') THEN 'Surgical'
            WHEN trim(specialty) IN ('Emergency Medicine', 'Urgent Care') THEN 'Emergency'
            WHEN trim(specialty) IN ('Radiology', 'Pathology', 'Anesthesiology') THEN 'Ancillary'
            ELSE 'Other' END AS specialty_category,
       trim(practice_name) AS practice_name, upper(trim(practice_state)) AS practice_state, is_active
FROM providers WHERE provider_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY _loaded_at DESC) = 1
"""

# Current procedure dimension: one row per normalised code.
DIM_PROCEDURES_SQL = f"""WITH s AS ({STG_PROCEDURES_SQL}),
cur AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY procedure_code ORDER BY _loaded_at DESC) = 1)
SELECT md5(procedure_code) AS procedure_key, procedure_code, procedure_description, procedure_category, code_type,
       standard_charge, rvu_work, rvu_practice, rvu_malpractice, rvu_total,
       CASE WHEN standard_charge >= 5000 THEN 'high_cost' WHEN standard_charge >= 1000 THEN 'medium_cost'
            WHEN standard_charge >= 250 THEN 'low_cost' ELSE 'minimal_cost' END AS cost_tier,
       CASE WHEN rvu_total >= 10 THEN 'high_complexity' WHEN rvu_total >= 5 THEN 'medium_complexity'
            WHEN rvu_total >= 1 THEN 'low_complexity' ELSE 'minimal_complexity' END AS rvu_complexity_tier
FROM cur
"""

# Payments per payer, payment month and method.
PAYMENT_METHOD_MIX_SQL = f"""WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY}, {DIM_PAYERS_BODY}, {FCT_PAYMENTS_BODY}
SELECT payer_key, date_trunc('month', payment_date)::DATE AS payment_month, payment_method,
       count(*) AS payment_count, sum(paid_amount)::DECIMAL(18,2) AS method_total
FROM fct_payments GROUP BY 1, 2, 3
"""

# Payer scorecard over all months, grouped by names.
PAYER_SCORECARD_SQL = f"""WITH m AS ({MART_PAYER_PERFORMANCE_SQL})
SELECT payer_name, plan_type, payer_category,
       {mean1_dec_sql("payer_performance_score")}::DOUBLE AS performance_score,
       {mean1_dec_sql("denial_rate_pct")}::DOUBLE AS denial_rate,
       {mean1_dec_sql("collection_rate_pct")}::DOUBLE AS collection_rate,
       {mean1_dec_sql("avg_days_to_payment")}::DOUBLE AS avg_days_to_payment,
       round(sum(total_billed), 2)::DOUBLE AS total_billed, round(sum(total_paid), 2)::DOUBLE AS total_paid,
       round(sum(total_denied), 2)::DOUBLE AS total_denied
FROM m GROUP BY 1, 2, 3
"""

# Provider leaderboard over all months, grouped by names.
PROVIDER_LEADERBOARD_SQL = f"""WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY}, {PROVIDER_REVENUE_BODY}, {DIM_PROVIDERS_BODY},
k AS (
  SELECT p.provider_name, p.specialty, p.specialty_category, r.gross_collection_rate, r.denial_rate, r.claim_volume,
         r.gross_charges, r.net_collections,
         round(0.25 * r.net_collection_rate + 0.25 * r.first_pass_resolution_rate + 0.20 * (100 - r.denial_rate)
               + 0.15 * r.clean_claim_rate
               + 0.15 * CASE WHEN r.avg_days_in_ar <= 25 THEN 100 WHEN r.avg_days_in_ar <= 40 THEN 80
                             WHEN r.avg_days_in_ar <= 60 THEN 60 WHEN r.avg_days_in_ar <= 90 THEN 40 ELSE 20 END, 1)
           ::DECIMAL(18,1) AS revenue_health_score
  FROM provider_monthly_revenue r LEFT JOIN dim_providers p ON p.provider_key = r.provider_key)
SELECT provider_name, specialty, specialty_category,
       {mean1_dec_sql("gross_collection_rate")}::DOUBLE AS collection_rate,
       {mean1_dec_sql("denial_rate")}::DOUBLE AS denial_rate,
       sum(claim_volume)::INTEGER AS claim_volume,
       round(sum(gross_charges), 2)::DOUBLE AS gross_charges, round(sum(net_collections), 2)::DOUBLE AS net_collections,
       {mean1_dec_sql("revenue_health_score")}::DOUBLE AS health_score
FROM k GROUP BY 1, 2, 3
"""

# Denials per category and month.
DENIALS_BY_CATEGORY_MONTH_SQL = f"""WITH m AS ({MART_DENIAL_SUMMARY_SQL})
SELECT denial_category, strftime(denial_month, '%Y-%m') AS month, sum(total_denials) AS total_denials,
       round(sum(total_denied_amount), 2)::DOUBLE AS denied_amount,
       {mean1_dec_sql("appeal_overturn_rate_pct")}::DOUBLE AS overturn_rate,
       sum(appeals_submitted) AS appeals_submitted, sum(appeals_overturned) AS appeals_overturned
FROM m GROUP BY 1, 2
"""

# Status path of each claim line across loads.
CLAIM_STATUS_HISTORY_SQL = f"""WITH {CURRENT_CTES},
v AS (SELECT claim_id, claim_line_id, _loaded_at, min(claim_status) AS claim_status
      FROM stg_claims GROUP BY 1, 2, 3),
o AS (SELECT *, lag(claim_status) OVER w AS prev, row_number() OVER w AS pos
      FROM v WINDOW w AS (PARTITION BY claim_id, claim_line_id ORDER BY _loaded_at))
SELECT claim_id, claim_line_id, count(*) AS versions, first(claim_status ORDER BY _loaded_at) AS first_status,
       first(claim_status ORDER BY _loaded_at DESC) AS current_status,
       CAST(count(*) FILTER (WHERE pos > 1 AND claim_status IS DISTINCT FROM prev) AS INTEGER) AS status_changes,
       min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
FROM o GROUP BY 1, 2
"""

# Load lag per feed and load month (late = more than 7 days).
LATE_ARRIVAL_PROFILE_SQL = """
WITH x AS (
  SELECT 'claims' AS source_table, _loaded_at, datediff('day', submission_date, _loaded_at::DATE) AS lag
  FROM claims WHERE submission_date IS NOT NULL
  UNION ALL SELECT 'payments', _loaded_at, datediff('day', payment_date, _loaded_at::DATE)
  FROM payments WHERE payment_date IS NOT NULL
  UNION ALL SELECT 'denials', _loaded_at, datediff('day', denial_date, _loaded_at::DATE)
  FROM denials WHERE denial_date IS NOT NULL)
SELECT source_table, date_trunc('month', _loaded_at)::DATE AS load_month, count(*) AS row_count,
       count(*) FILTER (WHERE lag > 7) AS late_rows, max(lag)::INTEGER AS max_lag_days
FROM x GROUP BY 1, 2
"""

# Lines serviced outside the patient's coverage, or with an unknown patient.
COVERAGE_GAP_CLAIMS_SQL = f"""WITH {CURRENT_CTES},
p AS (SELECT patient_id, coverage_start_date, coverage_end_date FROM patients WHERE patient_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY _loaded_at DESC) = 1),
j AS (SELECT l.claim_id, l.claim_line_id, l.patient_id, l.service_date, p.coverage_start_date, p.coverage_end_date,
             CASE WHEN p.patient_id IS NULL THEN 'unknown_patient'
                  WHEN p.coverage_start_date IS NOT NULL AND l.service_date < p.coverage_start_date THEN 'before_start'
                  WHEN p.coverage_end_date IS NOT NULL AND l.service_date > p.coverage_end_date THEN 'after_end'
             END AS reason
      FROM lines l LEFT JOIN p ON p.patient_id = l.patient_id WHERE l.service_date IS NOT NULL)
SELECT * FROM j WHERE reason IS NOT NULL
"""

# Lines billed to neither of the patient's payers.
PAYER_MISMATCH_CLAIMS_SQL = f"""WITH {CURRENT_CTES},
p AS (SELECT patient_id, primary_payer_id, secondary_payer_id FROM patients WHERE patient_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY _loaded_at DESC) = 1)
SELECT l.claim_id, l.claim_line_id, l.patient_id, l.payer_id, p.primary_payer_id, p.secondary_payer_id
FROM lines l JOIN p ON p.patient_id = l.patient_id
WHERE l.payer_id IS NOT NULL AND NOT coalesce(l.payer_id = p.primary_payer_id, false)
  AND NOT coalesce(l.payer_id = p.secondary_payer_id, false)
"""

# Billed and paid with every subtotal by payer category, plan and service month.
PAYER_BILLING_ROLLUP_SQL = f"""WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY}, {DIM_PAYERS_BODY},
j AS (SELECT y.payer_category, y.plan_type, date_trunc('month', f.service_date)::DATE AS service_month,
             f.billed_amount, f.paid_amount
      FROM fct_claims f LEFT JOIN dim_payers y ON y.payer_key = f.payer_key)
SELECT CAST(3 - (grouping(payer_category) + grouping(plan_type) + grouping(service_month)) AS INTEGER) AS grouping_level,
       payer_category, plan_type, service_month, sum(billed_amount)::DECIMAL(18,2) AS billed,
       sum(paid_amount)::DECIMAL(18,2) AS paid, count(*) AS lines
FROM j GROUP BY ROLLUP (payer_category, plan_type, service_month)
"""

# Monthly receivables roll-forward with no missing month.
AR_ROLLFORWARD_MONTHLY_SQL = f"""WITH {CURRENT_CTES},
ch AS (SELECT date_trunc('month', submission_date)::DATE AS month, sum(billed_amount) AS c FROM lines
       WHERE submission_date IS NOT NULL AND billed_amount IS NOT NULL GROUP BY 1),
co AS (SELECT date_trunc('month', payment_date)::DATE AS month, sum(paid_amount) AS p FROM pays
       WHERE payment_date IS NOT NULL AND paid_amount IS NOT NULL
         AND claim_id IN (SELECT claim_id FROM lines) GROUP BY 1),
span AS (SELECT min(month) AS lo, max(month) AS hi FROM (SELECT month FROM ch UNION ALL SELECT month FROM co)),
months AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM span WHERE lo IS NOT NULL),
m AS (SELECT months.month, coalesce(ch.c, 0)::DECIMAL(18,2) AS new_charges,
             coalesce(co.p, 0)::DECIMAL(18,2) AS collections
      FROM months LEFT JOIN ch USING (month) LEFT JOIN co USING (month))
SELECT month, new_charges, collections,
       sum(new_charges - collections) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING)::DECIMAL(18,2) AS closing_balance
FROM m ORDER BY month
"""

# The contract period in force at each payment and the variance against its rate.
CONTRACT_RATE_AT_PAYMENT_SQL = f"""WITH {CURRENT_CTES},
billed AS (SELECT claim_id, sum(billed_amount) AS b FROM lines GROUP BY 1),
cand AS (
  SELECT p.payment_id, c.contract_rate_pct, c.effective_date
  FROM pays p JOIN payer_contracts c ON c.payer_id = p.payer_id AND c.effective_date <= p.payment_date
       AND (c.termination_date IS NULL OR c.termination_date >= p.payment_date)
  QUALIFY row_number() OVER (PARTITION BY p.payment_id ORDER BY c.effective_date DESC,
                             c.termination_date DESC NULLS FIRST, c.contract_rate_pct DESC) = 1)
SELECT p.payment_id, p.payer_id, p.payment_date, c.contract_rate_pct, c.effective_date,
       (CASE WHEN b.b > 0 AND c.contract_rate_pct IS NOT NULL
             THEN {ratio_sql("(10000 * CAST(p.paid_amount * 100 AS HUGEINT) - CAST(c.contract_rate_pct * 100 AS HUGEINT) * CAST(b.b * 100 AS HUGEINT))", "CAST(b.b * 100 AS HUGEINT)", 2)} END)::DECIMAL(18,2)
         AS rate_variance_pct
FROM pays p LEFT JOIN cand c ON c.payment_id = p.payment_id LEFT JOIN billed b ON b.claim_id = p.claim_id
"""

# Appeal outcomes per payer and reason code, one row per current denial and payer.
APPEAL_OUTCOME_BY_REASON_SQL = f"""WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY}, {FCT_DENIALS_BODY},
one AS (SELECT DISTINCT denial_id, payer_key, denial_reason_code, appeal_status, is_appealed, denied_amount
        FROM fct_denials),
g AS (SELECT payer_key, denial_reason_code, count(*) AS denials,
             count(*) FILTER (WHERE is_appealed) AS appeals_filed,
             count(*) FILTER (WHERE appeal_status = 'overturned') AS overturned,
             count(*) FILTER (WHERE appeal_status = 'upheld') AS upheld,
             count(*) FILTER (WHERE appeal_status IN ('submitted', 'in_review')) AS pending,
             coalesce(sum(denied_amount) FILTER (WHERE appeal_status = 'overturned'), 0)::DECIMAL(18,2)
               AS recovered_amount
      FROM one GROUP BY 1, 2)
SELECT *, {pct_sql("overturned", "overturned + upheld", money=False)} AS overturn_rate_pct FROM g
"""

# Reason code to category by the built-in code table.
DENIAL_CATEGORY_BY_CODE_SQL = """
SELECT denial_id, upper(trim(denial_reason_code)) AS denial_reason_code,
       CASE WHEN upper(trim(denial_reason_code)) IN ('1', '2', '3') THEN 'Patient Responsibility'
            WHEN upper(trim(denial_reason_code)) IN ('4', '5', '181', '182', '236') THEN 'Coding Error'
            WHEN upper(trim(denial_reason_code)) IN ('16', '151', '226', '227') THEN 'Missing Information'
            WHEN upper(trim(denial_reason_code)) IN ('18') THEN 'Duplicate'
            WHEN upper(trim(denial_reason_code)) IN ('26', '27', '31', '32', '33', '109') THEN 'Eligibility'
            WHEN upper(trim(denial_reason_code)) IN ('29') THEN 'Timely Filing'
            WHEN upper(trim(denial_reason_code)) IN ('39', '55', '136', '197') THEN 'Authorization'
            WHEN upper(trim(denial_reason_code)) IN ('49', '170') THEN 'Medical Necessity'
            WHEN upper(trim(denial_reason_code)) IN ('50', '96', '167', '204') THEN 'Non-Covered Service'
            WHEN upper(trim(denial_reason_code)) IN ('23', '45', '97') THEN 'Contractual'
            WHEN upper(trim(denial_reason_code)) IN ('35', '119', '222') THEN 'Benefit Limit'
            WHEN upper(trim(denial_reason_code)) IN ('234') THEN 'Bundling'
            WHEN upper(trim(denial_reason_code)) IN ('242') THEN 'Out of Network'
            ELSE 'Uncategorized' END AS mapped_category
FROM denials WHERE denial_id IS NOT NULL
"""

# Denial rows dated before their claim's submission.
CHECK_DENIAL_AFTER_SUBMISSION_SQL = f"""WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY}, {FCT_DENIALS_BODY}
SELECT denial_id, claim_id, claim_line_id, submission_date, denial_date,
       datediff('day', submission_date, denial_date) AS days_diff
FROM fct_denials WHERE denial_date < submission_date
"""

# Aging rows paired with each paid or denied line of the same claim.
CHECK_AGING_ONLY_OPEN_SQL = f"""WITH {CURRENT_CTES}, {FCT_CLAIMS_BODY}
SELECT a.claim_id, a.claim_line_id, c.claim_line_id AS matched_line_id, c.claim_status, c.is_paid, c.is_denied
FROM fct_claims a JOIN fct_claims c ON c.claim_id = a.claim_id AND (c.is_paid OR c.is_denied)
WHERE NOT a.is_paid AND NOT a.is_denied AND a.outstanding_balance > 0
"""

# Five most frequent reason codes per payer of the denied claim's lines.
TOP_DENIAL_REASONS_PER_PAYER_SQL = f"""WITH {CURRENT_CTES},
cp AS (SELECT DISTINCT claim_id, payer_id FROM lines),
g AS (SELECT cp.payer_id, d.denial_reason_code, count(*) AS denial_count,
             sum(d.denied_amount)::DECIMAL(18,2) AS denied_amount
      FROM dens d JOIN cp ON cp.claim_id = d.claim_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY payer_id ORDER BY denial_count DESC,
                                   denial_reason_code ASC NULLS LAST) AS rank FROM g)
SELECT payer_id, denial_reason_code, CAST(rank AS INTEGER) AS rank, denial_count, denied_amount FROM r WHERE rank <= 5
"""

# Rows breaking a not-null rule: raw ids and the required staged columns.
CHECK_NOT_NULL_SQL = f"""WITH {CURRENT_CTES}
SELECT 'claims' AS table_name, 'claim_id' AS column_name, CAST(NULL AS VARCHAR) AS row_ref, _loaded_at AS loaded_at
FROM claims WHERE claim_id IS NULL
UNION ALL SELECT 'payments', 'payment_id', NULL, _loaded_at FROM payments WHERE payment_id IS NULL
UNION ALL SELECT 'denials', 'denial_id', NULL, _loaded_at FROM denials WHERE denial_id IS NULL
UNION ALL SELECT 'patients', 'patient_id', NULL, _loaded_at FROM patients WHERE patient_id IS NULL
UNION ALL SELECT 'providers', 'provider_id', NULL, _loaded_at FROM providers WHERE provider_id IS NULL
UNION ALL SELECT 'payers', 'payer_id', NULL, _loaded_at FROM payers WHERE payer_id IS NULL
UNION ALL SELECT 'procedure_codes', 'procedure_code', NULL, _loaded_at FROM procedure_codes WHERE procedure_code IS NULL
UNION ALL SELECT 'stg_claims', 'claim_line_id', claim_id, _loaded_at FROM stg_claims WHERE claim_line_id IS NULL
UNION ALL SELECT 'stg_claims', 'billed_amount', claim_id, _loaded_at FROM stg_claims WHERE billed_amount IS NULL
UNION ALL SELECT 'stg_claims', 'service_date', claim_id, _loaded_at FROM stg_claims WHERE service_date IS NULL
UNION ALL SELECT 'stg_denials', 'claim_id', denial_id, _loaded_at FROM denials
  WHERE denial_id IS NOT NULL AND claim_id IS NULL
UNION ALL SELECT 'stg_denials', 'denied_amount', denial_id, _loaded_at FROM denials
  WHERE denial_id IS NOT NULL AND denied_amount IS NULL
UNION ALL SELECT 'stg_payments', 'paid_amount', payment_id, _loaded_at FROM payments
  WHERE payment_id IS NOT NULL AND paid_amount IS NULL
"""

# Normalised status and method values outside their accepted lists.
CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'stg_claims' AS table_name, 'claim_status' AS column_name, v AS value, count(*) AS occurrences
FROM (SELECT lower(trim(claim_status)) AS v FROM claims WHERE claim_id IS NOT NULL)
WHERE v IS NOT NULL AND v NOT IN ('submitted', 'accepted', 'denied', 'paid', 'appealed') GROUP BY v
UNION ALL
SELECT 'stg_denials', 'appeal_status', v, count(*)
FROM (SELECT coalesce(lower(trim(appeal_status)), 'none') AS v FROM denials WHERE denial_id IS NOT NULL)
WHERE v NOT IN ('none', 'submitted', 'in_review', 'overturned', 'upheld') GROUP BY v
UNION ALL
SELECT 'stg_payments', 'payment_method', v, count(*)
FROM (SELECT lower(trim(payment_method)) AS v FROM payments WHERE payment_id IS NOT NULL)
WHERE v IS NOT NULL AND v NOT IN ('eft', 'check', 'virtual_card') GROUP BY v
"""

# Staged amounts outside their inclusive bounds.
CHECK_BETWEEN_SQL = """
SELECT 'stg_claims' AS table_name, 'billed_amount' AS column_name, claim_line_id AS row_ref,
       round(billed_amount, 2)::DECIMAL(18,2) AS value
FROM claims WHERE claim_id IS NOT NULL AND (round(billed_amount, 2) < 0 OR round(billed_amount, 2) > 999999)
UNION ALL SELECT 'stg_denials', 'denied_amount', denial_id, round(denied_amount, 2)::DECIMAL(18,2)
FROM denials WHERE denial_id IS NOT NULL AND round(denied_amount, 2) < 0
UNION ALL SELECT 'stg_payments', 'paid_amount', payment_id, round(paid_amount, 2)::DECIMAL(18,2)
FROM payments WHERE payment_id IS NOT NULL AND round(paid_amount, 2) < 0
"""

# Distinct payment ids sharing claim, payment date and paid amount.
DUPLICATE_PAYMENT_DETECTION_SQL = f"""WITH {CURRENT_CTES}
SELECT claim_id, payment_date, paid_amount, count(DISTINCT payment_id) AS payment_count,
       string_agg(payment_id, ', ' ORDER BY payment_id) AS payment_ids,
       (paid_amount * count(DISTINCT payment_id))::DECIMAL(18,2) AS total_paid
FROM pays WHERE claim_id IS NOT NULL AND payment_date IS NOT NULL AND paid_amount IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT payment_id) >= 2
"""

# Every claims row (no mark: first run or full refresh).
NEW_ROWS_SINCE_MARK_SQL = "SELECT claim_id, claim_line_id, claim_status, billed_amount, _loaded_at FROM claims"

# Repeated values of the columns that must be unique.
CHECK_UNIQUE_SQL = """
WITH v AS (
  SELECT 'claims' AS table_name, 'claim_id' AS column_name, claim_id AS value FROM claims
  UNION ALL SELECT 'payments', 'payment_id', payment_id FROM payments
  UNION ALL SELECT 'denials', 'denial_id', denial_id FROM denials
  UNION ALL SELECT 'patients', 'patient_id', patient_id FROM patients
  UNION ALL SELECT 'providers', 'provider_id', provider_id FROM providers
  UNION ALL SELECT 'payers', 'payer_id', payer_id FROM payers
  UNION ALL SELECT 'procedure_codes', 'procedure_code', procedure_code FROM procedure_codes
  UNION ALL SELECT 'stg_denials', 'denial_id', denial_id FROM denials
  UNION ALL SELECT 'stg_payments', 'payment_id', payment_id FROM payments
  UNION ALL SELECT 'stg_patients', 'patient_id', patient_id FROM patients
  UNION ALL SELECT 'stg_providers', 'provider_id', provider_id FROM providers
  UNION ALL SELECT 'stg_payers', 'payer_id', payer_id FROM payers
  UNION ALL SELECT 'stg_procedures', 'procedure_code', upper(trim(procedure_code)) FROM procedure_codes)
SELECT table_name, column_name, value, count(*) AS occurrences FROM v WHERE value IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

# Newest load per feed, its age at 2026-01-01 00:00 and the freshness status.
SOURCE_FRESHNESS_SQL = """
WITH m AS (
  SELECT 'claims' AS source_table, max(_loaded_at) AS max_loaded_at FROM claims
  UNION ALL SELECT 'denials', max(_loaded_at) FROM denials
  UNION ALL SELECT 'patients', max(_loaded_at) FROM patients
  UNION ALL SELECT 'payers', max(_loaded_at) FROM payers
  UNION ALL SELECT 'payments', max(_loaded_at) FROM payments
  UNION ALL SELECT 'procedure_codes', max(_loaded_at) FROM procedure_codes
  UNION ALL SELECT 'providers', max(_loaded_at) FROM providers),
a AS (SELECT source_table, max_loaded_at,
             CAST(epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(max_loaded_at) AS DOUBLE) / 3.6e9 AS age_hours
      FROM m)
SELECT source_table, max_loaded_at, age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END
         AS status
FROM a
"""

# Rows and declared columns of each raw feed.
RAW_SOURCE_LOAD_SQL = """
SELECT 'claims' AS source_table, count(*) AS row_count, 14 AS column_count FROM claims
UNION ALL SELECT 'denials', count(*), 10 FROM denials
UNION ALL SELECT 'patients', count(*), 9 FROM patients
UNION ALL SELECT 'payers', count(*), 8 FROM payers
UNION ALL SELECT 'payments', count(*), 11 FROM payments
UNION ALL SELECT 'procedure_codes', count(*), 9 FROM procedure_codes
UNION ALL SELECT 'providers', count(*), 10 FROM providers
"""

# Rows and distinct keys of the two lookups.
LOOKUP_SEED_LOAD_SQL = """
SELECT 'denial_reason_codes' AS seed_name, count(*) AS row_count, count(DISTINCT denial_code) AS distinct_keys
FROM denial_reason_codes
UNION ALL SELECT 'payer_contracts', count(*), count(DISTINCT payer_id) FROM payer_contracts
"""

# Payer scorecard rows of government payers.
FILTER_SEGMENTS_SQL = f"""WITH s AS ({PAYER_SCORECARD_SQL})
SELECT payer_name, plan_type, payer_category, performance_score, denial_rate, collection_rate
FROM s WHERE payer_category IN ('government')
"""

# Payers with a traffic-light band by performance score.
PAYER_SCORE_BANDS_SQL = f"""WITH s AS ({PAYER_SCORECARD_SQL})
SELECT payer_name, plan_type, payer_category, performance_score,
       CASE WHEN performance_score < 40 THEN 'red' WHEN performance_score < 65 THEN 'amber' ELSE 'green' END AS band
FROM s
"""

# Distinct specialty groups and payer categories offered as filters.
FILTER_OPTIONS_SQL = f"""WITH s AS ({PAYER_SCORECARD_SQL}), b AS ({PROVIDER_LEADERBOARD_SQL})
SELECT DISTINCT 'specialty' AS filter_name, specialty_category AS option FROM b WHERE specialty_category IS NOT NULL
UNION
SELECT DISTINCT 'payer_category', payer_category FROM s WHERE payer_category IS NOT NULL
"""

# Payments of each claim split over its lines: cut shares first, then one cent each for the lines that lost most.
PROCEDURE_REIMBURSEMENT_SQL = f"""WITH {CURRENT_CTES},
paid AS (SELECT claim_id, CAST(sum(coalesce(paid_amount, 0)) * 100 AS HUGEINT) AS cents FROM pays GROUP BY claim_id),
billing AS (
  SELECT claim_id, CAST(sum(greatest(coalesce(billed_amount, 0), 0)) * 100 AS HUGEINT) AS total, count(*) AS n
  FROM lines GROUP BY claim_id),
weighed AS (
  SELECT l.*, p.cents, CASE WHEN total > 0 THEN total ELSE n END AS weights,
         CASE WHEN total > 0 THEN CAST(greatest(coalesce(billed_amount, 0), 0) * 100 AS HUGEINT) ELSE 1 END AS weight
  FROM lines l JOIN billing USING (claim_id) LEFT JOIN paid p USING (claim_id)),
cut AS (
  SELECT *, abs(coalesce(cents, 0)) * weight // weights AS share, abs(coalesce(cents, 0)) * weight % weights AS lost
  FROM weighed),
settled AS (
  SELECT *, sign(coalesce(cents, 0)) * (share + CASE WHEN
    row_number() OVER (PARTITION BY claim_id ORDER BY lost DESC, claim_line_id ASC NULLS LAST)
      <= abs(coalesce(cents, 0)) - sum(share) OVER (PARTITION BY claim_id) THEN 1 ELSE 0 END) AS got
  FROM cut),
totals AS (
  SELECT procedure_code, payer_id, count(*) AS line_count, count(cents) AS paid_lines,
         sum(coalesce(billed_amount, 0))::DECIMAL(18,2) AS billed,
         (CAST(sum(got) AS DECIMAL(30,0)) * 0.01::DECIMAL(3,2))::DECIMAL(18,2) AS collected
  FROM settled GROUP BY procedure_code, payer_id)
SELECT *, {pct_sql("collected", "billed")} AS collection_rate_pct FROM totals
"""

# Claims with an open patient share and a second insurer that neither was billed nor paid.
SECONDARY_BILLING_WORKLIST_SQL = f"""WITH {CURRENT_CTES},
insured AS (
  SELECT patient_id, secondary_payer_id FROM patients WHERE patient_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY _loaded_at DESC) = 1)
SELECT l.claim_id, l.patient_id, i.secondary_payer_id,
       (SELECT min(payment_date) FROM pays p WHERE p.claim_id = l.claim_id) AS first_payment_date,
       (SELECT sum(patient_responsibility) FROM pays p WHERE p.claim_id = l.claim_id)::DECIMAL(18,2) AS open_amount
FROM (SELECT DISTINCT claim_id, patient_id FROM lines) l JOIN insured i USING (patient_id)
WHERE i.secondary_payer_id IS NOT NULL AND open_amount > 0
  AND NOT EXISTS (SELECT 1 FROM lines o WHERE o.claim_id = l.claim_id AND o.payer_id = i.secondary_payer_id)
  AND NOT EXISTS (SELECT 1 FROM pays p WHERE p.claim_id = l.claim_id AND p.payer_id = i.secondary_payer_id)
"""


def _known_at_close_sql(table: str, key: str, date: str, amount: str, measure: str) -> str:
    """Sums per month from the versions that were current at each close, chosen anew for every close."""
    return f"""
SELECT date_trunc('month', {date})::DATE AS report_month, close_month, '{measure}' AS measure,
       sum(coalesce(round({amount}, 2), 0)) AS amount
FROM (SELECT * FROM {table}, closes WHERE _loaded_at < close_month + INTERVAL 1 MONTH AND {key.split(",")[0]} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY close_month, {key} ORDER BY _loaded_at DESC) = 1)
GROUP BY ALL"""


# Every month's figures at each close, with each close's current versions chosen from all rows loaded before it.
MONTH_CLOSE_RESTATEMENT_SQL = f"""WITH months AS (
  SELECT DISTINCT date_trunc('month', d)::DATE AS report_month FROM (
    SELECT submission_date AS d FROM claims WHERE claim_id IS NOT NULL
    UNION ALL SELECT payment_date FROM payments WHERE payment_id IS NOT NULL
    UNION ALL SELECT denial_date FROM denials WHERE denial_id IS NOT NULL) WHERE d IS NOT NULL),
closes AS (
  SELECT unnest(generate_series((SELECT min(report_month) FROM months), {AS_OF} - INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE
    AS close_month),
known AS ({" UNION ALL ".join(_known_at_close_sql(*feed) for feed in (
    ("claims", "claim_id, claim_line_id", "submission_date", "billed_amount", "charges"),
    ("payments", "payment_id", "payment_date", "paid_amount", "collections"),
    ("denials", "denial_id", "denial_date", "denied_amount", "denied")))}),
figures AS (
  SELECT m.report_month, c.close_month,
         {", ".join(f"coalesce(sum(amount) FILTER (measure = '{m}'), 0)::DECIMAL(18,2) AS {m}" for m in ("charges", "collections", "denied"))}
  FROM months m JOIN closes c ON c.close_month >= m.report_month
  LEFT JOIN known k ON k.report_month = m.report_month AND k.close_month = c.close_month GROUP BY ALL)
SELECT f.*, {", ".join(f"(f.{m} - o.{m})::DECIMAL(18,2) AS {m}_change" for m in ("charges", "collections", "denied"))}
FROM figures f JOIN figures o ON o.report_month = f.report_month AND o.close_month = f.report_month
"""

# Claims without an answer within 30 days, from the current lines, payments and denials.
UNANSWERED_CLAIMS_SQL = f"""WITH {CURRENT_CTES},
sent AS (
  SELECT claim_id, min(submission_date) AS submission_date, bool_or(coalesce(claim_status IN ('paid', 'denied'), false)) AS closed
  FROM lines GROUP BY claim_id HAVING min(submission_date) IS NOT NULL),
answers AS (
  SELECT claim_id, min(day) AS answer_date FROM (
    SELECT claim_id, payment_date AS day FROM pays UNION ALL SELECT claim_id, denial_date FROM dens) GROUP BY claim_id)
SELECT claim_id, submission_date, submission_date + 30 AS due_date, answer_date
FROM sent LEFT JOIN answers USING (claim_id)
WHERE submission_date + 30 < {AS_OF} AND (answer_date > submission_date + 30 OR (answer_date IS NULL AND NOT closed))
"""
