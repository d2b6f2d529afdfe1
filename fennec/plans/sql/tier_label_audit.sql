-- Stored tier against the policy tier of the score.
select credit_tier, policy_tier, coalesce(credit_tier = policy_tier, false) as matches, count(*)::bigint as applications
from (select credit_tier, case when credit_score between 720 and 850 then 'Super Prime'
    when credit_score between 680 and 719 then 'Prime' when credit_score between 620 and 679 then 'Near Prime'
    when credit_score between 550 and 619 then 'Subprime' when credit_score between 300 and 549 then 'Deep Subprime' end as policy_tier
  from auto_applications) t
group by credit_tier, policy_tier
