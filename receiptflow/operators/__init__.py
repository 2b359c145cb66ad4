"""DataFrame -> DataFrame operators: views, reports, audit jobs and command workflows."""
