-- Distinct requests with unusable inputs and the failing fields.
with r as (select distinct * from credit_requests)
select request_id, problems from (
  select request_id, list_filter([
    case when credit_score is null then 'credit_score' end,
    case when annual_income is null or annual_income <= 0 then 'annual_income' end,
    case when existing_monthly_debt is null then 'existing_monthly_debt' end,
    case when loan_amount_requested is null then 'loan_amount_requested' end,
    case when vehicle_value is null or vehicle_value <= 0 then 'vehicle_value' end,
    case when vehicle_year is null then 'vehicle_year' end,
    case when term_months <= 0 then 'term_months' end], lambda x: x is not null) as problems
  from r) t
where len(problems) > 0
