SELECT DISTINCT * FROM user_info
