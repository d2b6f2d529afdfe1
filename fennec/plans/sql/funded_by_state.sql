-- Approved loans and amount per known state.
select state, count(*)::bigint as funded_loans, cast(sum(cast(loan_amount as decimal(28,6))) as double) as total_funded
from auto_applications where decision = 'Approved' and state is not null
group by state order by total_funded
