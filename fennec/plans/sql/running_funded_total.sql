-- Running total of funded amounts in (funded_date, loan_id) order.
select funded_date, loan_id, round(cast(cast(cast(loan_amount as double) as varchar) as decimal(38,18)), 2)::double as loan_amount,
  round(cast(cast(cast(cast(sum(cast(loan_amount as decimal(28,6))) over (order by funded_date nulls first, loan_id nulls first) as double) as double) as varchar) as decimal(38,18)), 2)::double as running_portfolio_total
from loan_performance l join auto_applications a using (application_id) order by funded_date nulls first, loan_id
