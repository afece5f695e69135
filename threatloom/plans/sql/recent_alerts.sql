-- The hundred newest alerts.
-- include: _alert_page.sql
SELECT * FROM page
