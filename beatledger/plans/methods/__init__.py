"""Analysis of offences and their modus operandi (MO) codes."""
