"""Advertising campaigns: return on ad spend (ROAS) and conversion by channel, segment and month."""
