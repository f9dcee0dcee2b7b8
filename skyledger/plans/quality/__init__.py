"""Data quality: validation rules, profiling and the country name audit."""
