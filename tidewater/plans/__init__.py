"""End-to-end jobs.  Each public function takes a session and the folder that
holds the input tables and returns a lazy DataFrame; oracle SQL constants
beside a job state the same result in plain SQL over the same tables."""
