-- The latest record of the default host.
-- include: _latest_hosts.sql
SELECT ip, anomaly_score, severity, "timestamp", num_connections, unique_dst_ips, avg_bytes_sent,
       avg_bytes_received, dns_entropy, rare_ports_count
FROM latest WHERE ip = '10.200.0.66'
