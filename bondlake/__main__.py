from bondlake.cli import main

main()
