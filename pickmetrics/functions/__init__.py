"""Column expressions: parsing, packed dates/times, calendar rules, position measures and KPIs."""
