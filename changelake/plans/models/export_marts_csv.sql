select * replace (nullif(full_name, '') as full_name, nullif(email, '') as email) from mart_user_purchase_summary
