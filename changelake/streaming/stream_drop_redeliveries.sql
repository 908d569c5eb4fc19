select distinct topic, record_value from topic_records where starts_with(topic, 'shop.') and record_value is not null
