-- What landing writes, without the date of writing.
select table_name, record_value as line from topic_envelopes where record_value is not null
