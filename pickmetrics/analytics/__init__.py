"""KPI drill-down analytics: periods, workload, containers, articles, trends and estimates."""
