"""Data-quality checks for records that the loads drop or repair, and issues they cannot detect."""
