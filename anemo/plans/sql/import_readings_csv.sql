-- An exported and imported table is the table itself.
SELECT * FROM stored_readings
