"""History tables that retain the data each snapshot refresh would overwrite."""
