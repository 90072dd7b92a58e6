SELECT dr_no, lat, lon FROM incidents WHERE located
