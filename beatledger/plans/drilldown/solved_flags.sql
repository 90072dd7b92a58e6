SELECT dr_no, status, is_solved::INT AS solved FROM incidents
