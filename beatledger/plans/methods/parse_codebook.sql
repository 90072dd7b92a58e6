SELECT mo_code, description, is_weapon FROM codebook
