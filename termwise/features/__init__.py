"""Feature engineering: transform raw student records into one feature row per student and term."""
