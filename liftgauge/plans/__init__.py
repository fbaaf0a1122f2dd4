"""Jobs with multiple outputs: standard reports and folders of saved SQL queries."""
