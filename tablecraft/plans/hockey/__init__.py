"""Hockey: result and goalie histories, team form, and daily game predictions."""
