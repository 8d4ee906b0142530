with events as (
  select 'clinical' as feed, patid, eventdate, consid, medcode in (select medcode from medical) as known, true as decodes from clinical
  union all
  select 'therapy', patid, eventdate, consid, prodcode in (select prodcode from product), true from therapy
  union all
  select feed, patid, eventdate, consid, medcode in (select medcode from medical), feed <> 'test' or exists (
    select 1 from code_list t where t.list = 'test_type' and t.code = o.enttype and (
      (t.data_fields in (7, 8) and exists (select 1 from lookup where lookup_type_id = 56 and cast(code as varchar) = o.data1)
       and exists (select 1 from lookup where lookup_type_id = 83 and cast(code as varchar) = o.data3)
       and exists (select 1 from lookup where lookup_type_id = 85 and cast(code as varchar) = o.data4))
      or (t.data_fields = 4 and exists (select 1 from lookup where lookup_type_id = 85 and cast(code as varchar) = o.data1))))
  from other_event o
),
days as (select distinct patid, eventdate from events where eventdate is not null and consid in (select consid from consultation)),
judged as (
  select feed, e.patid,
         case when e.eventdate is null then 'undated' when d.patid is null then 'no_visit'
              when not coalesce(known, false) then 'unknown_code' when not decodes then 'undecoded' else 'converted' end as outcome
  from events e left join days d on d.patid = e.patid and d.eventdate = e.eventdate
),
listed as (
  select feed, outcome from (values ('clinical'), ('therapy'), ('referral'), ('immunisation'), ('test')) f(feed),
  (values ('undated'), ('no_visit'), ('unknown_code'), ('undecoded'), ('converted')) o(outcome)
  where outcome <> 'undecoded' or feed = 'test'
)
select l.feed, l.outcome, count(j.patid) as row_count, count(distinct j.patid) as person_count
from listed l left join judged j on j.feed = l.feed and j.outcome = l.outcome group by l.feed, l.outcome
