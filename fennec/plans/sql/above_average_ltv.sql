-- Funded loans above the mean LTV of approved applications.
select loan_id, credit_tier, credit_score, round(cast(cast(cast(ltv_ratio as double) as varchar) as decimal(38,18)), 3)::double as ltv, round(cast(cast(cast(loan_amount as double) as varchar) as decimal(38,18)), 2)::double as loan_amount, status
from loan_performance l join auto_applications a using (application_id)
where ltv_ratio > (select (cast(sum(cast(ltv_ratio as decimal(28,6))) as double) / nullif(count(ltv_ratio), 0)) from auto_applications where decision = 'Approved')
order by ltv_ratio desc
