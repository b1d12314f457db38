SELECT dt_refe, $summary_metrics FROM ($cleaned_trips) GROUP BY dt_refe
