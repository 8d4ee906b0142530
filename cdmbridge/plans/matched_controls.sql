with people as ({{person}}), deaths as (select person_id, min(death_date) as death_date from ({{death}}) group by person_id),
cases as (select p.*, d.death_date from people p join deaths d using (person_id) where d.death_date is not null),
pairs as (
  select c.person_id as case_id, k.person_id as control_id, c.death_date as index_date,
         row_number() over (partition by c.person_id order by abs(k.year_of_birth - c.year_of_birth), k.person_id) as match_rank
  from cases c
  join people k on k.care_site_id = c.care_site_id and k.gender_concept_id = c.gender_concept_id
    and abs(k.year_of_birth - c.year_of_birth) <= 2 and k.person_id <> c.person_id
  join patient s on s.patid = k.person_id and s.crd <= c.death_date and (s.tod is null or s.tod > c.death_date)
  where not exists (select 1 from deaths d where d.person_id = k.person_id and d.death_date <= c.death_date)
)
select case_id, control_id, index_date, cast(match_rank as integer) as match_rank from pairs where match_rank <= 4
