"""DataFrame -> DataFrame operators over person-day panels."""
