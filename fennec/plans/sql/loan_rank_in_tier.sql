-- Approved applications ranked by amount within stored tier.
select application_id, credit_tier, loan_amount, credit_score,
  (rank() over (partition by credit_tier order by loan_amount desc))::bigint as rank_in_tier,
  round(cast(cast(cast(cast(sum(cast(loan_amount as decimal(28,6))) over (partition by credit_tier) as double) / count(loan_amount) over (partition by credit_tier) as double) as varchar) as decimal(38,18)), 2)::double as tier_avg_loan
from auto_applications where decision = 'Approved'
order by credit_tier nulls first, rank_in_tier
