select page_id, payload_bytes, payload_digest,
       case when payload_bytes >= 1000 and page_id < newest then 'revisit' else 'response' end as record_type,
       case when record_type = 'revisit' then newest end as refers_to
from (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha1(coalesce(html, '')) as payload_digest,
           max(page_id) over (partition by html) as newest
    from pages
)
