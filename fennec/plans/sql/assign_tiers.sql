-- Policy tier of every distinct request.
with r as (select distinct * from credit_requests)
select request_id, credit_score,
  case when credit_score between 720 and 850 then 'Super Prime' when credit_score between 680 and 719 then 'Prime' when credit_score between 620 and 679 then 'Near Prime' when credit_score between 550 and 619 then 'Subprime' when credit_score between 300 and 549 then 'Deep Subprime' end as credit_tier,
  case when credit_score between 720 and 850 then 0.0::double when credit_score between 680 and 719 then 0.02::double when credit_score between 620 and 679 then 0.06::double when credit_score between 550 and 619 then 0.12::double when credit_score between 300 and 549 then 0.19::double end as tier_premium,
  case when credit_score between 720 and 850 then 0.50::double when credit_score between 680 and 719 then 0.48::double when credit_score between 620 and 679 then 0.43::double when credit_score between 550 and 619 then 0.38::double when credit_score between 300 and 549 then 0.33::double end as max_dti,
  case when credit_score between 720 and 850 then 1.20::double when credit_score between 680 and 719 then 1.20::double when credit_score between 620 and 679 then 1.15::double when credit_score between 550 and 619 then 1.10::double when credit_score between 300 and 549 then 1.05::double end as max_ltv
from r
