SELECT dr_no AS "DR_NO", date_rptd AS "Date Rptd", area AS "AREA", area_name AS "AREA NAME",
       crm_cd_desc AS "Crm Cd Desc", mocodes AS "Mocodes", vict_age AS "Vict Age", status AS "Status",
       lat AS "LAT", lon AS "LON"
FROM raw_incidents
