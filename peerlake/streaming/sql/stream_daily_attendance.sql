SELECT * FROM {{daily_attendance}}
