SELECT brand_index, brand, brand_name, shop_name, api_version FROM usable
