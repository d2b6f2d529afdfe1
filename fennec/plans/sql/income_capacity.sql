-- Largest loan affordable at 15% of monthly income.
with r as (select distinct * from credit_requests),
t as (
  select *, case when credit_score between 720 and 850 then 'Super Prime' when credit_score between 680 and 719 then 'Prime' when credit_score between 620 and 679 then 'Near Prime' when credit_score between 550 and 619 then 'Subprime' when credit_score between 300 and 549 then 'Deep Subprime' end as credit_tier,
    case when credit_score between 720 and 850 then 0.0::double when credit_score between 680 and 719 then 0.02::double when credit_score between 620 and 679 then 0.06::double when credit_score between 550 and 619 then 0.12::double when credit_score between 300 and 549 then 0.19::double end as tier_premium,
    case when credit_score between 720 and 850 then 0.50::double when credit_score between 680 and 719 then 0.48::double when credit_score between 620 and 679 then 0.43::double when credit_score between 550 and 619 then 0.38::double when credit_score between 300 and 549 then 0.33::double end as max_dti,
    case when credit_score between 720 and 850 then 1.20::double when credit_score between 680 and 719 then 1.20::double when credit_score between 620 and 679 then 1.15::double when credit_score between 550 and 619 then 1.10::double when credit_score between 300 and 549 then 1.05::double end as max_ltv,
    coalesce(term_months, 60) as term,
    case when vehicle_value = 0 then null else loan_amount_requested / vehicle_value end as ltv,
    2025 - vehicle_year as age
  from r),
p as (
  select *,
    case term when 36 then 0.0::double when 48 then 0.0025::double when 60 then 0.005::double
      when 72 then 0.0075::double else 0.01::double end as term_premium,
    case when ltv <= 1.00::double then 0.0::double when ltv <= 1.10::double then 0.005::double
      when ltv <= 1.20::double then 0.0075::double when ltv is not null then 0.015::double end as ltv_premium,
    case when age <= 2 then 0.0::double when age <= 4 then 0.005::double when age <= 6 then 0.01::double
      when age <= 8 then 0.015::double when age is not null then 0.025::double end as age_premium
  from t where credit_score >= 500 and credit_tier is not null),
q as (
  select *, 0.055::double + tier_premium + term_premium + ltv_premium + age_premium as rate,
    annual_income / 12.0::double as gross_monthly_income
  from p),
s as (
  select *,
    case when term <= 0 then null when rate = 0 then loan_amount_requested / term
      else loan_amount_requested * (rate / 12.0::double) / (1.0::double - pow(1.0::double + rate / 12.0::double, -term)) end
      as proposed_payment,
    case when term <= 0 then null when rate = 0 then gross_monthly_income * 0.15::double * term
      else gross_monthly_income * 0.15::double * (1.0::double - pow(1.0::double + rate / 12.0::double, -term))
        / (rate / 12.0::double) end as max_loan_by_income
  from q)
select request_id, gross_monthly_income, max_loan_by_income from s where rate is not null
