select distinct on (user_id) user_id, email, full_name, signup_at, updated_at
from users_raw
where not __deleted
order by user_id, __ts_ms desc nulls last, __seq desc
