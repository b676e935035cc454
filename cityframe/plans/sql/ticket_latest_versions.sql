WITH d AS (SELECT DISTINCT * FROM parking_tickets WHERE summons_number IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY summons_number
      ORDER BY loaded_at DESC, violation_code ASC NULLS LAST) AS rn FROM d
)
SELECT summons_number, plate_id, registration_state, plate_type, issue_date, violation_code, vehicle_make, issuing_agency,
       violation_time, violation_county, house_number, street_name, violation_description, loaded_at
FROM r WHERE rn = 1
