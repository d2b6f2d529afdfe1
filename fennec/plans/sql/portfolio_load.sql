-- Funded loans with their application data.
select l.loan_id, l.application_id, l.funded_date, l.status, l.days_past_due, l.remaining_balance, l.monthly_payment,
  a.application_date, a.state, a.credit_score, a.credit_tier, a.loan_amount, a.term_months, a.ltv_ratio, a.dti_ratio,
  a.interest_rate, a.decision
from loan_performance l join auto_applications a using (application_id)
