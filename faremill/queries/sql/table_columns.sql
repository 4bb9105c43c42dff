SELECT row_number() OVER ()::INT AS column_no, *
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM ($silver_build))
      ON COLUMNS(*) INTO NAME column_name VALUE filled)
