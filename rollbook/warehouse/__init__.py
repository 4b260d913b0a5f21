"""The stored star schema: its tables, load modes, migrations, run log and views."""
