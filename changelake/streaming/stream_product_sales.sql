select * from fct_product_sales
