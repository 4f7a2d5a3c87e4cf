SELECT * FROM dump_profile
