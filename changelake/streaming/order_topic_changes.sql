-- The typed events of the orders topic that name their order.
select * from outstanding_changes where topic = 'shop.public.orders' and order_id is not null
