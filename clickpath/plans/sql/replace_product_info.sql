SELECT DISTINCT * FROM product_info
