${replay_commands}
