-- The stored fact after a full build equals the fact.
select * from {{fact_trips}} f
