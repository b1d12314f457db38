-- A drained stream equals a full refresh.
$refresh_daily_summary
