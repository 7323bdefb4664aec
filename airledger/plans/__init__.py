"""The warehouse models: staging views, the star schema, the marts and the dashboard panels."""
